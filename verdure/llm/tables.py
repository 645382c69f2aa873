"""Reading the corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from verdure.session import delete_folder, scratch_path, ship_package
from verdure.sources.tables import table_path

_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``pages``, ``embeddings``)."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, so
    that later steps neither repeat its work nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes, at its end, the tables that ``stored`` wrote within it, except for
    the last one: the result, which must not need the others any more."""
    outer, mine = _PASSING.get(), []
    token = _PASSING.set(mine)
    try:
        yield mine
    finally:
        _PASSING.reset(token)
        for path in mine[:-1]:
            delete_folder(spark, path)
        if outer is not None:
            outer += mine[-1:]
