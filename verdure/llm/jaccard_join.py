"""Linking documents whose sets of word n-grams are nearly equal, exactly.

A parity-sketch join.  Each shingle of a document flips twelve bits in one of the
``k`` blocks, of 32 bits each, of its sketch.  Where two sets differ in ``d``
shingles, their sketches differ in ``d`` blocks and ``12 d`` bits at most; so with
``k > d`` one block at least is equal.  How many shingles a linked pair may
differ in follows from its size.  Documents are therefore sketched per band of
sizes, joined on equal blocks, filtered by how many blocks and bits of their
sketches differ, and compared shingle by shingle at last.  No linked pair is missed.

Documents with equal sets count as one from the start.  Groups of many similar
documents are not expanded into pairs: each block's members are first compared
with its hub, and only members that are in different components after that, and
differ from the hub in some of the same shingles, are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.components import connected_components
from verdure.llm.tables import corpus_table, passing_tables, stored
from verdure.llm.tokens import offsets_of, text_slices
from verdure.operators.membership import rows_maybe_in, rows_numbered

#: Ratio between the largest sizes of two neighbouring bands.
BAND_GROWTH = 1.25
#: The ways to flip six of 16 bits.  A shingle flips one of them in either half of
#: its block: 64 million ways, so that few blocks of one shingle are equal by chance.
HALVES = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(16), 6)], dtype=np.uint32)
FLIPS = 12
#: Bits of a block's key that hold its band.
BAND_BITS = 7
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[3]
    x = (x ^ (x >> np.uint64(27))) * _MIX[4]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but space and the control characters tab to
    carriage return; A to Z count as lower case.  A text of fewer words is one
    shingle, one without words has none.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), "[\\x09-\\x0d]", " ")
    lists = pc.split_pattern(plain, " ")
    at = lists.offsets.to_numpy()
    found = lists.values.slice(at[0], at[-1] - at[0])
    there = pc.binary_length(found).to_numpy(zero_copy_only=False) > 0
    coded = found.dictionary_encode()
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
    hashes = distinct[coded.indices.to_numpy()[there]]
    at = offsets_of(there)[at - at[0]]
    out = []
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            rolled = rolled * _MIX[0] + hashes[k : k + len(rolled)] * _MIX[1]
        rolled = mixed(rolled)
        for a, b in zip(at.tolist(), at[1:].tolist(), strict=False):
            if b - a >= words:
                out.append(np.unique(rolled[a : b - words + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = short * _MIX[2] + h * _MIX[1]
                out.append(mixed(np.array([short])))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out


class Bands:
    """Bands of set sizes and the blocks that each needs for ``threshold`` (a
    percentage): linked sets of ``a <= b`` shingles differ in at most
    ``(a + b) * (100 - threshold) / (100 + threshold)``, which is never more than
    ``a * (100 - threshold) / threshold``."""

    def __init__(self, threshold: int):
        self.threshold = threshold

    def most_apart(self, smaller: int) -> int:
        return smaller * (100 - self.threshold) // self.threshold

    def band(self, size: int) -> int:
        return int(np.ceil(np.log(size) / np.log(BAND_GROWTH) - 1e-9))

    def largest(self, band: int) -> int:
        return int(BAND_GROWTH**band + 1e-6)

    def most_apart_in(self, band: int, size: int) -> int:
        """What a set of ``size`` may differ in from a linked one of the same band."""
        partner = min(self.largest(band), size * 100 // self.threshold)
        return (size + partner) * (100 - self.threshold) // (100 + self.threshold)

    def blocks(self, band: int) -> int:
        """One more than a linked pair may differ in, as no set of the band is larger
        than its end, and some to spare: see ``least_shared``."""
        apart = self.most_apart_in(band, self.largest(band))
        return apart + 2 + apart // 12

    def least_shared(self, band: int, size: int, bits: np.ndarray) -> int:
        """How many blocks that are not empty a set shares with each linked one of its
        band.  0 if an empty block may be all that they share: empty blocks are alike in
        unrelated documents, so other sets leave them out; one side with few empty
        blocks is enough to find a pair by another block."""
        return max(0, len(bits) - self.most_apart_in(band, size) - np.count_nonzero(bits == 0))

    def of(self, size: int) -> range:
        """Bands where a set meets sets as large as itself or larger."""
        return range(self.band(size), self.band(max(size, size * 100 // self.threshold)) + 1)


def sketch(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks of 32 bits; every hash flips ``FLIPS`` bits of one of them.  The hashes
    are sorted, and their upper half names the block, so those of a block are neighbours."""
    half = np.uint64(32)
    block = ((hashes >> half) * np.uint64(blocks)) >> half
    way = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(len(HALVES) ** 2)) >> half
    upper, lower = np.divmod(way, np.uint64(len(HALVES)))
    starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
    out = np.zeros(blocks, dtype=np.uint32)
    out[block[starts]] = np.bitwise_xor.reduceat(HALVES[upper] << np.uint32(16) | HALVES[lower], starts)
    return out.view(np.int32)


def sketches(docs: DataFrame, key: str, text: str, words: int, threshold: int) -> DataFrame:
    """``(id, n, sum, xor, bands)``: size and two hashes of each row's set, and
    its sketch for each band in which it may meet a partner."""
    one = T.StructType([T.StructField("band", T.IntegerType()), T.StructField("least", T.IntegerType()), T.StructField("bits", T.ArrayType(T.IntegerType(), False))])
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("xor", T.LongType()),
        T.StructField("bands", T.ArrayType(one, False)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(threshold)
        for batch in batches:
            for a, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                count = np.array([len(s) for s in sets], dtype=np.int64)
                # Sets that only equal ones can link with need no sketch.
                own = [list(bands.of(len(s))) if bands.most_apart(len(s)) else [] for s in sets]
                bits = [sketch(s, bands.blocks(j)) for s, js in zip(sets, own, strict=True) for j in js]
                lists = pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(x) for x in bits], dtype=np.int64)).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *bits])))
                sizes = [(j, len(s)) for s, js in zip(sets, own, strict=True) for j in js]
                least = pa.array([bands.least_shared(*of, x) for of, x in zip(sizes, bits, strict=True)], pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array([j for js in own for j in js], pa.int32()), least, lists], ["band", "least", "bits"])
                with np.errstate(over="ignore"):
                    sums = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                xors = np.array([np.bitwise_xor.reduce(s) for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, len(texts)), pa.array(count), pa.array(sums), pa.array(xors), pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(j) for j in own], dtype=np.int64)).astype(np.int32)), pairs)],
                    names=schema.names,
                )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, schema)


def hashed_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)`` for rows of ``(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                at = offsets_of(np.array([len(s) for s in sets], dtype=np.int64)).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id long, shingles array<bigint>")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``wanted``.  Most others are left out
    before the join, so that it moves few texts."""
    return rows_maybe_in(docs, "id", wanted).join(wanted, "id", "left_semi")


def links_among(pairs: DataFrame, bits: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Those of the pairs ``(a, b, band)`` that link: first by the blocks and bits
    in which their sketches differ, then by their sets."""
    pairs = stored(pairs, "pairs")
    bits = rows_maybe_in(bits, "id", pairs.select("a").union(pairs.select("b")))

    def side(x: str) -> DataFrame:
        return bits.select(F.col("id").alias(x), "band", F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))

    apart = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))
    near = pairs.join(side("a"), ["a", "band"]).join(side("b"), ["b", "band"])
    near = near.where(F.greatest("n_a", "n_b") * threshold <= F.least("n_a", "n_b") * 100)
    near = near.select("a", "b", apart.alias("apart"), F.expr(f"(n_a + n_b) * {100 - threshold} div {100 + threshold}").alias("most"))
    near = near.where(F.size(F.array_remove("apart", 0)) <= F.col("most")).where(F.aggregate("apart", F.lit(0), lambda t, x: t + x) <= FLIPS * F.col("most"))
    near = stored(near.select("a", "b").distinct(), "near-pairs")

    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
    sets = stored(hashed_sets(texts_of(docs, wanted), words), "shingles")
    both = near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common * 100 >= (F.size("_a") + F.size("_b") - common) * threshold).select("a", "b")


def pairs_by_difference(spokes: DataFrame, found: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Pairs ``(a, b, band)`` of different components that may link, out of
    ``(id, hub, band)``, where ``found`` has the components so far.

    One of such a pair does not link with the hub.  It can then link only with
    sets that differ from the hub in some of the same shingles, by the triangle
    inequality of the Jaccard distance.  Two sets that link differ from each other
    in few shingles, ``most``, and have the rest of these differences in common; so
    the first few in a common order are enough to find them by.  Differences that
    the fewest sets have come first: sets that do not link seldom share those.
    The more two sets differ from the hub, the more of it they must share, and
    the earlier.
    """
    placed = spokes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = placed.join(found.select(F.col("id").alias("hub"), F.col("component").alias("centre")), "hub", "left").withColumn("centre", F.coalesce("centre", "hub"))
    mixed_hubs = placed.groupBy("hub", "band").agg(F.count("*").alias("all"), F.count_if(F.col("component") != F.col("centre")).alias("strays")).where("all > 1 and strays > 0")
    placed = stored(placed.join(mixed_hubs.select("hub", "band"), ["hub", "band"]).drop("centre"), "apart")

    wanted = placed.select("id").union(placed.select("hub")).distinct()
    sets = stored(hashed_sets(texts_of(docs, wanted), words), "shingles")
    both = placed.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("centre")), "hub")
    apart = F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))
    both = both.select("id", F.size("shingles").alias("n"), "band", "component", "hub", apart.alias("apart")).withColumn("far", F.size("apart"))
    keys = both.select("id", "n", "band", "component", "far", "hub", F.explode("apart").alias("shingle"))
    keys = keys.withColumn("difference", F.xxhash64("hub", "band", "shingle")).drop("shingle")
    alike = Window.partitionBy("difference")
    keys = keys.withColumn("members", F.count("*").over(alike)).withColumn("parted", F.min("component").over(alike) < F.max("component").over(alike))
    rarest = Window.partitionBy("id", "hub", "band").orderBy("members", "difference")
    keys = keys.withColumn("at", F.row_number().over(rarest) - 1).where(f"parted and at <= n * {100 - threshold} div {threshold}")
    keys = stored(keys.drop("hub", "members", "parted"), "differences")

    left, right = (keys.select("difference", *[F.col(c).alias(f"{c}_{x}") for c in ("band", "id", "n", "component", "far", "at")]) for x in "ab")
    fits = (F.col("n_a") * threshold <= F.col("n_b") * 100) & (F.col("n_b") * threshold <= F.col("n_a") * 100)
    most = F.expr(f"(n_a + n_b) * {100 - threshold} div {100 + threshold}")
    early = (2 * F.col("at_a") <= F.col("far_a") - F.col("far_b") + most) & (2 * F.col("at_b") <= F.col("far_b") - F.col("far_a") + most)
    pairs = left.join(right, "difference").where((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & fits & early)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.col("band_a").alias("band")).distinct()


def components_of_sets(sketched: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """``(id, component)`` of the sketched sets, all different, that link with others."""
    bits = sketched.select("id", "n", F.inline("bands"))
    blocks = bits.select("id", "band", "least", F.posexplode("bits").alias("at", "value")).where("value != 0 or least = 0")
    # Keys of 48 bits that hold the band too: most of what is shuffled are these rows.
    short = F.shiftleft(F.xxhash64("at", "value").bitwiseAND(F.lit((1 << (48 - BAND_BITS)) - 1)), BAND_BITS)
    blocks = blocks.select("id", short.bitwiseOR(F.col("band").cast("long")).alias("block"))

    def shared(blocks: DataFrame, name: str) -> DataFrame:
        # Counted where they lie, so that blocks are shuffled once.
        return stored(blocks.withColumn("members", F.count("*").over(Window.partitionBy("block"))).where("members > 1"), name)

    members = shared(blocks, "shared-blocks").withColumn("band", F.col("block").bitwiseAND(F.lit((1 << BAND_BITS) - 1)).cast("int"))
    # Common phrases make some blocks of unrelated documents equal, but too few of them.
    # Linked sets share ``least`` blocks, so the one with the fewest members that they
    # share is not among the last ``least - 1`` of either, and those are left out.
    of_set = Window.partitionBy("id", "band")
    members = members.join(bits.select("id", "band", "least"), ["id", "band"]).withColumn("found", F.count("*").over(of_set)).where("found >= least")
    members = members.withColumn("nth", F.row_number().over(of_set.orderBy("members", "block"))).where("nth <= found - greatest(least, 1) + 1")
    members = shared(members.select("id", "band", "block"), "likely-blocks")

    # Each member against the hub of its block: the one whose blocks are the
    # most common ones, as those of an original are among its edited copies.
    weight = members.groupBy("id", "band").agg(F.sum("members").alias("weight"))
    hubs = members.join(weight, ["id", "band"]).groupBy("block").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
    members = stored(members.join(hubs.select("block", (-F.col("top.id")).alias("hub")), "block").where("hub != id"), "spokes")
    pairs = members.select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b"), "band").distinct()
    links = stored(links_among(pairs, bits, docs, words, threshold), "links")

    # Then those that are still apart, where they differ from their hub alike.
    spokes = members.where("members > 2").select("id", "hub", "band").distinct()
    rest = pairs_by_difference(spokes, connected_components(links), docs, words, threshold)
    return connected_components(links.union(links_among(rest, bits, docs, words, threshold)))


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Two documents link when ``100 * common shingles >= threshold * all
    shingles``; the component is the smallest key that links lead to.  Texts
    without words, null ones too, link with nothing.  A null key has a null
    component and links with nothing; rows of one key are one document.  Other
    columns are not read.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(sketches(named, "id", "text", words, threshold).withColumn("row", F.monotonically_increasing_id()), "sketches")

    # Equal sets: their smallest key stands for all.
    same = ["n", "sum", "xor"]
    groups = rows.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"), F.min_by("row", "id").alias("row"))
    groups = stored(groups, "equal-sets")
    with passing_tables(docs.sparkSession):
        found = components_of_sets(rows_numbered(rows, "row", groups.select("row")), named, words, threshold).withColumnRenamed("id", "first")

    # Members of a group of equal sets take the component of its first key.
    placed = groups.join(found, "first", "left").withColumn("component", F.coalesce("component", "first")).drop("first", "row")
    return rows.select("id", *same).join(placed, same, "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document when a link takes nine tenths of all
    three-word shingles in common."""
    return similar_components(corpus_table(spark, root, "documents"), words=3, threshold=90)
