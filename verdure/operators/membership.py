"""Finding the rows whose key is in a large key table without moving the rows.

Rows with images are too heavy to shuffle for a join.  A bit table of fixed size,
built from the keys' hashes, fits every executor however many keys there are.  It
never misses a key; a few others pass, and an exact join of the small results
removes them later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of 64 bits; the broadcast table has at most so many rows of 12 bytes.
BIT_GROUPS = 1 << 18


def _bit_table(key: Column, keys: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The bit table ``(group, bits)`` of ``keys``, and the group and bit of ``key``."""

    def place(k: Column) -> tuple[Column, Column]:
        h = F.xxhash64(k)
        return F.pmod(h, F.lit(BIT_GROUPS)).cast("int"), F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")

    group, bit = place(keys[keys.columns[0]])
    bits = keys.select(group.alias("group"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy("group")
    bits = bits.agg(F.bit_or(F.call_function("shiftleft", F.col("one"), F.col("bit"))).alias("bits"))
    return bits, *place(key)


def rows_maybe_in(df: DataFrame, key: str | Column, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one column of ``keys``, and few
    others: about one row in a hundred at 170,000 keys, more with more keys."""
    bits, own_group, own_bit = _bit_table(F.col(key) if isinstance(key, str) else key, keys)
    found = df.join(F.broadcast(bits), own_group == bits["group"])
    return found.where(F.call_function("getbit", bits["bits"], own_bit) == 1).select(*[df[c] for c in df.columns])


def rows_numbered(df: DataFrame, row: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose number ``row`` is in the one column of ``wanted``.

    Exact, without moving the rows: 64 neighbouring numbers take one broadcast row,
    so numbers should follow one another, as ``monotonically_increasing_id`` gives them.
    """
    number = F.col(wanted.columns[0])
    group, bit = (lambda n: F.shiftright(n, 6)), (lambda n: n.bitwiseAND(F.lit(63)).cast("int"))
    bits = wanted.select(group(number).alias("_group"), F.expr("1L").alias("_one"), bit(number).alias("_bit")).groupBy("_group")
    bits = bits.agg(F.bit_or(F.call_function("shiftleft", F.col("_one"), F.col("_bit"))).alias("_bits"))
    found = df.join(F.broadcast(bits), group(F.col(row)) == F.col("_group"))
    return found.where(F.call_function("getbit", F.col("_bits"), bit(F.col(row))) == 1).select(df.columns)


def rows_not_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the one column of ``keys``, null ones
    too.  Exact; only rows that may be in ``keys`` are moved to find out."""
    bits, own_group, own_bit = _bit_table(F.col(key), keys)
    flagged = df.join(F.broadcast(bits), own_group == bits["group"], "left")
    maybe = F.coalesce(F.call_function("getbit", bits["bits"], own_bit) == 1, F.lit(False))
    doubtful = flagged.where(maybe).select(*[df[c] for c in df.columns])
    return flagged.where(~maybe).select(*[df[c] for c in df.columns]).union(doubtful.join(keys.toDF(key), key, "left_anti").select(df.columns))
