"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of five words is hashed once.  The upper eight bits of the hash
choose one of 256 bins and each bin keeps its least hash.  An empty bin takes
the value of another one, tried in an order that depends on the bin alone, so
that two texts fill it alike (optimal densification).  The low four bits of
each bin make the fingerprint, 256 hexadecimal digits.  Two digits agree by
chance once in 16 times, and the likeness is corrected for that.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.llm.tables import corpus_table

BINS, BITS, SHINGLE_WORDS = 256, 4, 5
#: Bits of a hash below those that choose the bin; all ones mean an empty bin.
_LOW = 56
_EMPTY = (1 << _LOW) - 1
#: Bins tried by hash for an empty bin before the next filled one is taken.
_TRIES = 16
#: Most stretches of the key range when following documents are paired.
MAX_STRETCHES = 100_000


def with_bins(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with the fingerprint of ``text`` as an array of 256 small numbers.

    Upper and lower case count as equal, and so does any white space.  A text of
    fewer than five words is one shingle; one without words (or null) has a
    fingerprint of zeros.  Working columns start with ``_fp_``.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), "")
    ends = [((b << _LOW) | _EMPTY) - (1 << 64 if b >= BINS // 2 else 0) for b in range(BINS)]
    hashes = F.when(
        F.size("_fp_words") >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(1), F.size("_fp_words") - (SHINGLE_WORDS - 1)), lambda i: F.xxhash64(F.slice("_fp_words", i, SHINGLE_WORDS))),
    ).when(F.size("_fp_words") > 0, F.array(F.xxhash64("_fp_words"))).otherwise(F.array().cast("array<bigint>"))

    def bin_of(x: Column) -> Column:
        return F.shiftright(x, _LOW)

    def tried(i: Column, k: int) -> Column:
        return F.get("_fp_filled", F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int"))

    def next_filled(i: Column) -> Column:
        turned = F.concat(F.slice("_fp_filled", i + 1, BINS), F.col("_fp_filled"))
        return F.get(F.filter(turned, lambda x: x.isNotNull()), F.lit(0))

    out = (
        df.withColumn("_fp_words", F.transform(words, lambda w: F.xxhash64(w)))
        # One last hash per bin makes every bin appear, in the same order.
        .withColumn("_fp_sorted", F.sort_array(F.concat(hashes, F.expr("array(" + ",".join(f"{e}L" for e in ends) + ")"))))
        .withColumn("_fp_least", F.filter("_fp_sorted", lambda x, i: (i == 0) | (bin_of(F.get("_fp_sorted", i - 1)) != bin_of(x))))
        .withColumn("_fp_filled", F.transform("_fp_least", lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("tinyint"))))
    )
    dense = F.transform("_fp_filled", lambda x, i: F.coalesce(x, *[tried(i, k) for k in range(_TRIES)], next_filled(i)))
    none = F.array_repeat(F.lit(0).cast("tinyint"), BINS)
    return out.withColumn(into, F.when(F.size("_fp_words") > 0, dense).otherwise(none)).drop("_fp_words", "_fp_sorted", "_fp_least", "_fp_filled")


def packed(bins: str | Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(bins, lambda x: F.hex(x.cast("int"))), ""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common shingles, from 0 to 1, corrected for digits
    that agree by chance."""
    chance = 1 / (1 << BITS)
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """``df`` with ``columns`` of the row that follows by ascending ``key``; the
    first row follows the last.  Null keys come first; rows of one key follow
    each other by the hash of ``columns``.

    The key range is cut into even stretches, each ordered in its own task.
    The first row of a stretch is also sent to the stretch before it; which
    rows these are is broadcast, ``MAX_STRETCHES`` keys at most.
    """
    found = df.agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    stretches = min(MAX_STRETCHES, max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), found["n"] // 10_000))
    low, width = found["low"] or 0, max(1, -(-((found["high"] or 0) - (found["low"] or 0) + 1) // stretches))
    rows = df.withColumn("_stretch", F.coalesce(F.expr(f"(`{key}` - {low}L) div {width}L"), F.lit(-1)))

    by_stretch = Window.orderBy("_stretch")
    firsts = rows.groupBy("_stretch").agg(F.min(key).alias("_first"))
    last = F.max("_stretch").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("_first", F.coalesce(F.lag("_stretch").over(by_stretch), last).alias("_before"))
    sent = rows.join(F.broadcast(firsts), F.col(key).eqNullSafe(F.col("_first")), "left")
    places = F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_stretch").alias("s"), F.lit(0).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_stretch").alias("s"), F.lit(0).alias("guest")), F.struct(F.col("_before").alias("s"), F.lit(1).alias("guest")))
    )
    sent = sent.withColumn("_place", F.explode(places)).withColumns({"_stretch": F.col("_place.s"), "_guest": F.col("_place.guest")})
    order = Window.partitionBy("_stretch").orderBy("_guest", F.col(key).asc_nulls_first(), F.xxhash64(*columns))
    followed = sent.withColumns({f"{prefix}{c}": F.lead(c).over(order) for c in columns})
    return followed.where("_guest = 0").drop("_stretch", "_first", "_before", "_place", "_guest")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited text of it, whose second half is
    the beginning of the next document; state how alike they are, and how
    alike the document and the next one."""
    docs = corpus_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_bins(docs, "text", "bins"), "doc_id", ["text", "bins"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_bins(pairs.withColumn("edited", edited), "edited", "edited_bins")
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("bins").alias("fingerprint"),
        packed("edited_bins").alias("edited_fingerprint"),
        likeness("bins", "edited_bins").alias("near_edited"),
        likeness("bins", "next_bins").alias("near_next"),
    )
