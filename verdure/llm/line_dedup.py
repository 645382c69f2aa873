"""Removing lines that recur across documents, found with a log-template tree.

A line is parsed to a fixed depth: by its number of words, then by its leading
words, then by what follows them.  Numbers are variable fields, so a line recurs
when another document has it up to its numbers.

Words vary in few lines only, such as notices with a name.  In lines of eight
words or more, either half of the words after the leading ones may be such a
field, if the template recurs in many documents with many different values there.
Two documents that happen to begin and end a sentence alike keep it.

What varies must be outweighed by what does not: a template keeps two different
constant words at least, and these make up half of the line.  Where an open half
leaves too few, only numbers vary; where the whole line has too few, as a row of
figures has, it recurs only when all its text does.  In scripts without spaces,
two letters count as a word here.

A template that recurs is dropped everywhere but in the
first of them by key, so that each passage stays in the corpus once.

Only built-in functions are used.  Templates are counted by their hash, combined
before the shuffle; texts are shuffled once, to take out the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm.tables import corpus_table

LEADING_WORDS = 2
#: Between words; no-break and ideographic spaces count too.
SPACE = r"[\s\u00a0\u3000]+"
#: A word with a letter and no digit, and one with either.
CONSTANT = r"^[^\d\p{L}]*+\p{L}\D*+$"
FIELD = r"[\d\p{L}]"
#: Two letters of Thai, Lao, Burmese, Khmer, Japanese or Chinese.
UNSPACED = r"[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff]{2}"
LEAST_CONSTANT = 2
#: Lines with fewer words vary in their numbers only.
LEAST_OPEN = 8
#: Documents, and values of the open half, that make words a variable field.  Both
#: are counted by hashes of 64 classes, so some more may be needed, never fewer.
MANY = 8


def line_templates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, _text, line, template, value)``: the template hashes of every line
    that is not blank.  ``_text`` is a hash of the text, ``line`` counts from 0, and
    ``value`` is a hash of the open half, or null where only numbers vary."""
    lines = docs.select(key, F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, "\n")).alias("line", "_value"))
    lines = lines.where(F.col("_value").rlike(r"[^\s\u00a0\u3000]"))

    def words(line: str | Column) -> Column:
        return F.array_remove(F.split(line, SPACE), "")

    def found(pattern: str, *parts: str | Column) -> Column:
        spaced = F.regexp_replace(F.array_join(F.concat(*parts), " "), UNSPACED, " $0 ")
        return F.filter(F.split(spaced, " +"), lambda word: word.rlike(pattern))

    def outweighs(*parts: str | Column) -> Column:
        constant = found(CONSTANT, *parts)
        return (F.size(F.array_distinct(constant)) >= LEAST_CONSTANT) & (2 * F.size(constant) >= F.size(found(FIELD, "_words")))

    lines = lines.withColumn("_words", words(F.regexp_replace("_value", r"\d+", "0")))
    half = F.ceil((F.size("_words") - LEADING_WORDS) / 2).cast("int")
    leading = F.slice("_words", 1, LEADING_WORDS)
    parts = [F.slice("_words", F.lit(1 + LEADING_WORDS) + k * half, half) for k in range(2)]
    lines = lines.withColumn("_parts", F.array(*[F.xxhash64(part) for part in parts]))
    top = [F.size("_words"), leading]
    whole = F.xxhash64(*top, "_parts")
    closed = [F.get("_parts", F.lit(1 - k)) for k in range(2)]

    def of(template: Column, value: Column | None = None) -> Column:
        return F.struct(template.alias("template"), (F.lit(None).cast("long") if value is None else value).alias("value"))

    open_half = [of(F.xxhash64(*top, F.lit(k), closed[k]), F.get("_parts", F.lit(k))) for k in range(2)]
    # Only lines with numbers are weighed.  Not joined by "or", of which Spark may compute both sides.
    weighed = of(F.when(outweighs("_words"), whole).otherwise(F.xxhash64(words("_value"))))
    weighed_half = [F.when(outweighs(leading, parts[1 - k]), open_half[k]).otherwise(weighed) for k in range(2)]
    long = F.size("_words") >= LEAST_OPEN
    templates = (
        F.when(F.col("_value").rlike("[0-9]"), F.when(long, F.array_distinct(F.array(weighed, *weighed_half))).otherwise(F.array(weighed)))
        .when(long, F.array(of(whole), *open_half))
        .otherwise(F.array(of(whole)))
    )
    return lines.select(key, "_text", "line", F.inline(templates))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", many: int = MANY) -> DataFrame:
    """``docs`` without the lines whose template an earlier document has, and
    with ``lines_dropped``, which takes the place of a column of that name.

    All other columns stay.  A null or empty text, and blank lines, stay as they are.
    Rows with one key are one document, so its repeated lines stay; rows with a
    null key only count as later than all others.  Where words vary, ``many``
    documents with ``many`` values must have the template.
    """
    lines = line_templates(docs, key, text)

    def classes(of: str) -> Column:
        """How many of 64 hash classes occur, at most as many as there are values."""
        one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(7), of), F.lit(64)).cast("int"))
        return F.bit_count(F.bit_or(F.when(F.col("value").isNotNull(), one)))

    recurring = lines.groupBy("template").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.max(F.col(key).isNull()).alias("_unnamed"),
        F.coalesce(F.least(classes(key), classes("value")), F.lit(many)).alias("_varied"),
    )
    recurring = recurring.where(((F.col("_first") < F.col("_last")) | F.col("_unnamed")) & (F.col("_varied") >= many)).select("template", "_first")
    later = lines.join(recurring, "template").where(~F.col(key).eqNullSafe(F.col("_first")))
    drops = later.groupBy(F.col(key).alias("of"), "_text").agg(F.sort_array(F.collect_set("line")).alias("drop"))
    # One sign a line, so that each line finds its own at once.
    before = F.concat(F.array(F.lit(-1)), F.slice("drop", F.lit(1), F.size("drop") - 1))
    signs = F.zip_with("drop", before, lambda at, last: F.concat(F.repeat(F.lit("0"), at - last - 1), F.lit("1")))
    drops = drops.select("of", "_text", F.size("drop").alias("dropped"), F.array_join(signs, "").cast("binary").alias("signs"))

    joined = docs.join(drops, docs[key].eqNullSafe(drops["of"]) & (F.xxhash64(docs[text]) == drops["_text"]), "left")
    goes = F.lit("1").cast("binary")
    kept = F.array_join(F.filter(F.split(docs[text], "\n"), lambda _, i: F.substring(drops["signs"], i + 1, F.lit(1)) != goes), "\n")
    kept = F.when(drops["dropped"].isNull(), docs[text]).otherwise(kept)
    columns = [kept.alias(c) if c == text else docs[c] for c in docs.columns if c != "lines_dropped"]
    return joined.select(*columns, F.coalesce(drops["dropped"], F.lit(0)).alias("lines_dropped"))


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur from earlier documents."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    out = drop_recurring_lines(docs)
    return out.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), F.col("lines_dropped").cast("long"))
