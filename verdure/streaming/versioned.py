"""Latest-wins tables maintained by streaming micro-batches.

Each micro-batch writes its changed rows into its own partition
``batch_id=<n>``, replacing that partition if the batch is replayed after a
restart, so every batch is applied exactly once.  The table's current state
is, per key, the row from the highest batch id; a row with ``present`` false
is a tombstone that removes the key.  Reading the state "before batch n"
uses only earlier partitions, which keeps a replayed batch deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.session import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key_cols = list(key_cols)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows (with a ``present`` flag) as its partition.

        Only this table's own ``batch_id=<n>`` partition is replaced, which
        is what makes a replayed micro-batch apply exactly once.
        """
        cols = [f.name for f in self.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def versions(self, before: int | None = None) -> DataFrame:
        """All row versions with their ``batch_id`` (optionally only earlier ones)."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def current(self, before: int | None = None, include_tombstones: bool = False) -> DataFrame:
        """Per key, the row version of the latest batch."""
        v = self.versions(before)
        w = Window.partitionBy(*self.key_cols).orderBy(F.col("batch_id").desc())
        latest = v.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
        if not include_tombstones and "present" in latest.columns:
            latest = latest.where(F.col("present")).drop("present")
        return latest


def with_present(df: DataFrame, present: bool = True) -> DataFrame:
    return df.withColumn("present", F.lit(present))


def null_row(keys: DataFrame, schema: T.StructType) -> DataFrame:
    """Tombstone rows for ``keys``: key columns kept, others null, present false."""
    names = set(keys.columns)
    cols = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != "present"]
    return keys.select(*cols, F.lit(False).alias("present"))


def schema_with_present(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("present", T.BooleanType())])
