"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies that the mix should hold of it.
Of all rates between none and the most copies allowed that give each source its
target of words, those nearest to one copy a document (by relative entropy) are
the exponentially tilted ones: the odds of a document are multiplied by ``exp(x *
words)``, where ``x`` is one number a source.  These numbers solve a convex dual
problem, whose gradient is the words still missing.  Newton's method finds them.

The dual needs only how many documents of a source have how many words.  These
counts are combined before the shuffle, in classes of nearly equal size, of which
a source has some thousands however many documents it holds; all sources then
iterate at once, each in its own row.

Rates become copies from the longest documents to the shortest: what rounding one
class gains or loses in words, the next class makes up for.  Within a class,
documents are taken in the order of a seeded hash of their key, so that reruns
agree.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps; most sources need fewer than ten.
STEPS = 60
#: Documents that one task ranks at a time, about.
CELL_ROWS = 4000


def word_count(text: str | Column) -> Column:
    """Runs of anything but space and the control characters tab to carriage
    return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_shares(sources: DataFrame, share: float, most: int = 2, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: their part of
    ``share`` times all words.

    The weights repeat over the sources in code point order, null last.  A target
    stops at ``most`` times the source's size; what is over goes to the others by
    weight.  All sources below that limit then have the same target per unit of
    weight, which rises from step to step until no source is above.
    """
    # Places in the order: the partition's first place, and the place within it.
    ordered = stored(sources.orderBy(F.asc_nulls_last("source")).withColumn("_at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("_at", 33)
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select("_part", before.alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int"))
    weighted = ordered.withColumn("_part", part).join(parts, "_part").withColumn("_weight", weight).drop("_part", "_at", "_before")

    limit, level, before_level = most * F.col("source_size"), 0.0, None
    while level != before_level:
        full = F.col("_weight") * F.lit(level) >= limit
        left, free = weighted.agg(
            share * F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.sum(F.when(~full, F.col("_weight"))),
        ).first()
        before_level, level = level, left / free if free else level
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("_weight") * F.lit(level))).drop("_weight")


def _size_class(size: str) -> Column:
    """A class of sizes that differ by a 64th at most; larger sizes have larger
    classes."""
    shift = F.greatest(F.length(F.bin(size)) - 7, F.lit(0))
    return (128 * shift + F.floor(F.col(size) / F.pow(F.lit(2), shift))).cast("int")


def _tilt(classes: Column, target: Column, mean: Column, most: int) -> Column:
    """The source's multiplier, by Newton's method between bounds that close in."""

    def step(at: Column, _: Column) -> Column:
        def add(sums: Column, c: Column) -> Column:
            size = c.words / c.n / mean
            rate = most / (1 + (most - 1) * F.exp(-at.x * size))
            return F.struct((sums.missing - c.words * rate).alias("missing"), (sums.slope + c.words * size * rate * (1 - rate / most)).alias("slope"))

        sums = F.aggregate(classes, F.struct(target.alias("missing"), F.lit(0.0).alias("slope")), add)

        def move(s: Column) -> Column:
            low, high = F.when(s.missing > 0, at.x).otherwise(at.low), F.when(s.missing > 0, at.high).otherwise(at.x)
            newton = at.x + F.try_divide(s.missing, s.slope)
            inside = (newton > low) & (newton < high)
            return F.struct(F.when(inside, newton).otherwise((low + high) / 2).alias("x"), low.alias("low"), high.alias("high"))

        return F.get(F.transform(F.array(sums), move), F.lit(0))

    start = F.struct(F.lit(0.0).alias("x"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda at: at.x)


def _rounded(classes: Column, x: Column, mean: Column, target: Column, total: Column, most: int) -> Column:
    """Whole copies for each class, which come in falling order of size."""

    def take(done: Column, c: Column) -> Column:
        size = c.words / c.n
        rate = F.when(target >= most * total, F.lit(float(most))).when(target <= 0, F.lit(0.0)).otherwise(most / (1 + (most - 1) * F.exp(-x * size / mean)))
        wanted = c.n * rate + done.owed / size
        copies = F.least(F.greatest(F.round(wanted), F.lit(0.0)), most * c.n.cast("double"))
        of_class = F.struct(c["class"].alias("class"), c.n.alias("n"), copies.cast("long").alias("copies"))
        return F.struct(((wanted - copies) * size).alias("owed"), F.concat(done.classes, F.array(of_class)).alias("classes"))

    none = F.filter(F.transform(classes, lambda c: F.struct(c["class"].alias("class"), c.n.alias("n"), F.lit(0).cast("long").alias("copies"))), lambda _: F.lit(False))
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("owed"), none.alias("classes")), take, lambda done: done.classes)


def copies_for_targets(sized: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", most: int = 2, seed: int = 0) -> DataFrame:
    """``(key, source, size, copies)`` for every row of ``sized``, such that the
    words of each source's copies come near its ``target`` in ``targets``
    (``source``, ``target``).

    A null source is a source.  A target above ``most`` times the source's size
    counts as that limit; a source without a target gets no copies, and neither
    has a document without words.  Rows that share a key are taken one by one.
    Other columns are not read.
    """
    # Null equals null in these keys, and differs from every text.
    tagged = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = sized.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"), tagged.alias("of"))
    rows = rows.withColumn("class", _size_class("size"))
    counts = rows.where("size > 0").groupBy("of", "class").agg(F.count("*").alias("n"), F.sum("size").alias("words"))

    target = targets.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"), F.col("target").cast("double"))
    each = counts.groupBy("of").agg(
        F.sum("words").cast("double").alias("total"),
        (F.sum("words") / F.sum("n")).alias("mean"),
        F.sort_array(F.collect_list(F.struct("class", "n", "words")), asc=False).alias("classes"),
    ).join(target, "of")
    tilted = each.withColumn("x", _tilt(F.col("classes"), F.col("target"), F.col("mean"), most))
    plan = tilted.select("of", F.inline(_rounded(F.col("classes"), F.col("x"), F.col("mean"), F.col("target"), F.col("total"), most)))
    plan = stored(plan.withColumnRenamed("n", "docs"), "copies")

    # Places within a class, found in cells of bounded size.
    cells_of_class = 1 + rows.count() // CELL_ROWS
    draw = F.xxhash64(F.lit(seed), "key")
    cell = ["of", "class", "cell"]
    rows = rows.withColumn("draw", draw).withColumn("cell", F.pmod("draw", F.lit(cells_of_class)))
    earlier = Window.partitionBy("of", "class").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*cell).agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    cells = cells.join(plan, ["of", "class"], "left").drop("rows")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy("draw", "key", "size"))
    each_gets = F.expr("copies div docs") + (F.col("place") <= F.expr("copies % docs")).cast("long")
    return rows.join(cells, cell).withColumn("place", place).select(
        F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), F.coalesce(each_gets, F.lit(0)).alias("copies")
    )


def mixed(docs: DataFrame, copies: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``copies`` (one row a key)
    says, in no order.  A document without a row there, or with a null key, is left out."""
    times = copies.where("copies > 0").select(F.col(key).alias("of"), F.sequence(F.lit(1).cast("long"), "copies").alias("times"))
    rows = docs.join(times, docs[key] == times["of"])
    return rows.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(times["times"])).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, when sources share one and
    a half times all words by weight."""
    docs = corpus_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = stored(target_shares(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share=1.5), "targets")
    copies = copies_for_targets(sized, targets)
    same = copies["source"].eqNullSafe(targets["source"])
    return copies.join(targets, same).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
