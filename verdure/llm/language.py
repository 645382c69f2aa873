"""Language identification by fusing evidence with Bayes' rule.

Four kinds of evidence meet per document:

* the text: how likely its three-byte sequences are in each language;
* the language that markup or metadata declares;
* the suffix of the address (``.de``);
* a prior of the host, smoothed towards that of its parent domain and on
  towards the whole corpus, so that a host with few pages says little.

The text model is fitted on a bounded sample of labelled rows, dealt evenly to all
labels, so that rare languages are known too.  Everything else
is counted over the whole corpus by grouped aggregation, from the languages that
the texts alone suggest.  An even distribution over all sequences competes as
``und``: texts of another script, or without letters, are better explained by it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table, stored
from verdure.llm.tokens import offsets_of, slices, string_column

UNKNOWN = "und"
#: Hash classes of three-byte sequences.
CLASSES = 1 << 16
#: Labelled rows that the text model is fitted on, at most.
SAMPLE_ROWS = 4000
#: Bytes of text that a task scores at a time; its work space takes some 40 times as much.
SCORED_BYTES = 1 << 19
#: Neighbouring sequences share bytes; their evidence counts for a third.
TEMPER = 1 / 3
#: Rows that a parent's distribution counts for beside a host's own.
SMOOTHING = 20.0


def sequence_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets per text, classes)`` of the three-byte sequences of letters
    and what parts them; digits and signs count as a space."""
    clean = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\x00-\x60\x7b-\x7f]+", " ")
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    clean = pc.binary_join_element_wise(space, clean, space, space, none).cast(pa.large_binary())
    at = np.frombuffer(clean.buffers()[1], dtype=np.int64)[clean.offset : clean.offset + len(clean) + 1]
    data = np.frombuffer(clean.buffers()[2], dtype=np.uint8)[at[0] : at[-1]].astype(np.uint32)
    classes = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)
    # The last two of each text reach into the next one.
    keep = np.ones(len(data), dtype=bool)
    ends = at[1:] - at[0]
    keep[ends - 1] = keep[ends - 2] = False
    return offsets_of(np.diff(at) - 2), classes[keep[:-2]]


def fit_text_model(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> tuple[list[str], np.ndarray]:
    """``(languages, log likelihoods)`` from at most ``sample_rows`` rows with a
    text and a label; the last language is ``und``.

    Each label gets an even part of the rows, and what smaller ones leave over;
    it gets one row at least, even where there are more labels than rows.
    """
    usable = labelled.where((F.col(label) != UNKNOWN) & (F.length(text) > 0)).select(F.col(label).alias("label"), F.col(text).alias("text"))
    sizes = sorted((r["count"], r["label"]) for r in usable.groupBy("label").count().collect())
    parts, left = {}, sample_rows
    for k, (size, name) in enumerate(sizes):
        parts[name] = min(size, max(1, left // (len(sizes) - k)))
        left -= parts[name]
    # Some more are drawn than needed, so that chance leaves no label without rows.
    shares = {name: min(1.0, (parts[name] + 4 * parts[name] ** 0.5 + 10) / size) for size, name in sizes}
    rows = usable.sampleBy("label", shares, seed).toArrow()
    names = sorted(parts)
    counts = np.full((len(names) + 1, CLASSES), 0.01)
    for k, name in enumerate(names):
        texts = string_column(rows.filter(pc.equal(rows["label"], name))["text"][: parts[name]].combine_chunks())
        for a, b in slices(texts, SCORED_BYTES):
            counts[k] += np.bincount(sequence_classes(texts.slice(a, b - a))[1], minlength=CLASSES)
    counts[-1] = 1
    return [*names, UNKNOWN], np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(model: np.ndarray, text: str | Column) -> Column:
    """Tempered log likelihood of the whole text in each language."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score(column: pa.Array) -> pa.Array:
        texts = string_column(column)
        out = np.zeros((len(texts), len(model)))
        for a, b in slices(texts, SCORED_BYTES):
            at, classes = sequence_classes(texts.slice(a, b - a))
            for k, row in enumerate(model):
                total = np.concatenate([[0.0], np.cumsum(row[classes])])
                out[a:b, k] = (total[at[1:]] - total[at[:-1]]) * TEMPER
        return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(model)).cast(pa.list_(pa.float64()))

    return score(text)


def identify(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray],
    key: str = "doc_id",
    text: str = "text",
    declared: str | Column | None = None,
    host: str | Column | None = None,
) -> DataFrame:
    """``(key, text_hash, language, confidence, text_language)`` for every row.

    ``declared`` is the language that markup or metadata states; ``host`` a host
    name, whose last label is the address suffix and whose parent is the name
    without its first label.  Either may be null or missing, and then says
    nothing.  A text without letters (or null) is ``und`` whatever the rest says.
    Ties go to the language that comes first by name.  Repeated rows stay.
    """
    names, table = model
    n = len(names)
    none = F.lit(None).cast("string")
    site = F.lower(F.col(host) if isinstance(host, str) else host) if host is not None else none
    stated = F.substring_index(F.lower(F.col(declared) if isinstance(declared, str) else declared), "-", 1) if declared is not None else none
    languages = F.array(*[F.lit(x) for x in names])
    rows = docs.select(
        F.col(key),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"),
        text_evidence(table, text).alias("_text"),
        stated.alias("_declared"),
        site.alias("_host"),
        F.when(F.instr(site, ".") > 0, F.substring(site, F.instr(site, ".") + 1, F.length(site))).alias("_parent"),
        F.when(F.instr(site, ".") > 0, F.substring_index(site, ".", -1)).alias("_suffix"),
    ).withColumn("_best", F.array_position("_text", F.array_max("_text")).cast("int"))
    rows = stored(rows, "language-evidence")  # texts are scored once

    # Of each host, suffix and declared language: documents by their text's language.
    counted = [F.count_if(F.col("_best") == k + 1).cast("double") for k in range(n)]
    facts = ["_host", "_parent", "_suffix", "_declared"]
    grouped = rows.groupBy(*facts).agg(F.array(*counted).alias("_n"))

    def sums(by: list[str | Column], name: str) -> DataFrame:
        return grouped.groupBy(*by).agg(F.array(*[F.sum(F.get("_n", F.lit(k))) for k in range(n)]).alias(name))

    def total(x: str | Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def towards(own: str, parent: Column) -> Column:
        """Shares of ``own``, with ``parent`` counting for SMOOTHING rows more."""
        shares = F.zip_with(own, parent, lambda a, b: (a + SMOOTHING * b) / (total(own) + SMOOTHING))
        return F.when(F.col(own).isNull(), parent).otherwise(shares)

    def given_language(own: str) -> Column:
        """Log likelihood of a fact in each language, evenly smoothed."""
        odds = F.zip_with(own, "_all", lambda a, b: F.log((a + 1) / (b + n)))
        return F.when(F.col(own).isNull(), F.array_repeat(F.lit(0.0), n)).otherwise(odds)

    keys = grouped.withColumn("_one", F.lit(1)).join(sums([F.lit(1).alias("_one")], "_all"), "_one")
    for fact in facts:
        keys = keys.join(sums([fact], f"{fact}_n").where(F.col(fact).isNotNull()), fact, "left")
    corpus = F.transform("_all", lambda a: (a + 1) / (total("_all") + n))
    prior = F.transform(towards("_host_n", towards("_parent_n", corpus)), lambda p: F.log(p))
    facts_say = F.zip_with(prior, F.zip_with(given_language("_declared_n"), given_language("_suffix_n"), lambda a, b: a + b), lambda a, b: a + b)
    keys = keys.select(*[F.col(f).alias(f"{f}_k") for f in facts], facts_say.alias("_facts"))

    same = [F.col(f).eqNullSafe(F.col(f"{f}_k")) for f in facts]
    joined = rows.join(keys, same[0] & same[1] & same[2] & same[3]).withColumn("_all", F.zip_with("_text", "_facts", lambda a, b: a + b))
    joined = joined.withColumn("_most", F.array_max("_all"))
    best = F.get(languages, F.array_position("_all", F.col("_most")).cast("int") - 1)
    odds = 1 / F.aggregate("_all", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_most")))
    return joined.select(
        key,
        "text_hash",
        F.when(F.col("_letters"), best).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("_letters"), odds).otherwise(1.0).alias("confidence"),
        F.when(F.col("_letters"), F.get(languages, F.col("_best") - 1)).otherwise(UNKNOWN).alias("text_language"),
    )


def keep_known_languages(docs: DataFrame, least_confidence: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language stays unknown or unsure."""
    found = identify(docs, fit_text_model(docs), declared="lang", host="source")
    rejected = found.where((F.col("language") == UNKNOWN) | (F.col("confidence") < least_confidence)).select(F.col("doc_id").alias("_key"), "text_hash").distinct()
    here = F.col("doc_id").eqNullSafe(F.col("_key")) & F.xxhash64("text").eqNullSafe(F.col("text_hash"))
    return docs.join(rejected, here, "left_anti")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and how sure it is, from its text, its
    declared language and its source."""
    docs = corpus_table(spark, root, "documents")
    return identify(docs, fit_text_model(docs), declared="lang", host="source").drop("text_hash")
