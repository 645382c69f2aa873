"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the
``documents`` table, and returns what it keeps.  ``run`` writes every stage's
result to the shared folder and reads it back, so that a lost executor costs
one stage at most.  It is deleted when the next stage's result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm.encoding import encode
from verdure.llm.jaccard_join import similar_components
from verdure.llm.language import keep_known_languages
from verdure.llm.line_dedup import drop_recurring_lines
from verdure.llm.packing import pack
from verdure.llm.tables import corpus_table, passing_tables, stored
from verdure.llm.tokens import vocabulary_path
from verdure.operators.membership import rows_not_in


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return keep_known_languages(docs)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that earlier documents have; those that had
    no line of their own go."""
    kept = drop_recurring_lines(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates: five-word shingles,
    four fifths of them in common.  Rows that share a key stay or go together."""
    copies = similar_components(docs).where("component_id < doc_id").select("doc_id").distinct()
    return rows_not_in(docs, "doc_id", stored(copies, "copies"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of 4096, one row per piece."""
    return pack(encode(docs, vocabulary_path("word_bpe_49k.json"), end_id=2))


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = corpus_table(spark, root, "documents")
    before: list[str] = []
    for name, stage in STAGES:
        with passing_tables(spark) as passing:
            passing += before
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
            before = passing[-1:]
    return docs
