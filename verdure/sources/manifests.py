"""Label and test manifests: validation, revisions and the current label table.

A label decision is a raw row ``(image_id, healthy, multiple_diseases, rust,
scab, labelled_at)``.  Ids are trimmed of surrounding spaces and tabs; a row
is valid when its indicators are exactly one 1 and three 0s.  Per id, the
latest valid decision wins, copies count once, and an id whose latest
decisions disagree gets no label until a later revision settles it.

All steps are algebraic aggregations (max of structs, counts), so a hot id
holding a large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.classes import CLASS_NAMES
from verdure.functions.columns import class_name, indicator_columns, trim_id

INDICATORS = list(CLASS_NAMES)
RAW_LABEL_COLUMNS = ["image_id", *INDICATORS, "labelled_at"]


def _valid_one_hot() -> Column:
    cols = [F.col(c) for c in INDICATORS]
    in_range = F.lit(True)
    for c in cols:
        in_range = in_range & c.isNotNull() & c.isin(0, 1)
    return in_range & (sum(cols[1:], cols[0]) == 1)


def _label_of_indicators() -> Column:
    expr = F.lit(None).cast("int")
    for i in range(len(INDICATORS) - 1, -1, -1):
        expr = F.when(F.col(INDICATORS[i]) == 1, F.lit(i)).otherwise(expr)
    return expr


def with_validity(raw: DataFrame) -> DataFrame:
    """Add ``id`` (trimmed), ``valid`` and ``label`` (null unless valid)."""
    return (
        raw.withColumn("id", trim_id("image_id"))
        .withColumn("valid", (F.col("id") != "") & F.coalesce(_valid_one_hot(), F.lit(False)))
        .withColumn("label", F.when(F.col("valid"), _label_of_indicators()))
    )


def label_decisions(raw: DataFrame) -> DataFrame:
    """Distinct valid decisions ``(image_id, labelled_at, label)``.

    This is the mergeable state of the label table: a new batch of raw rows
    is folded in with a union and the same distinct.
    """
    return (
        with_validity(raw)
        .where("valid")
        .select(F.col("id").alias("image_id"), "labelled_at", "label")
        .distinct()
    )


def _latest_per_id(decisions: DataFrame) -> DataFrame:
    """Per id: revision count, latest instant, lowest and highest label then."""
    # (instant, label) packed into one long keeps the aggregation hash-based:
    # the max of micros*8 + label is the latest instant with its highest
    # label, and of micros*8 + (7 - label) the latest with its lowest.
    micros = F.unix_micros("labelled_at")
    agg = decisions.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max(micros * 8 + F.col("label")).alias("hi"),
        F.max(micros * 8 + (7 - F.col("label"))).alias("lo"),
    )
    return agg.select(
        "image_id",
        "revisions",
        F.timestamp_micros(F.expr("(hi - pmod(hi, 8)) div 8")).alias("labelled_at"),
        F.pmod("hi", F.lit(8)).cast("int").alias("max_label"),
        (7 - F.pmod("lo", F.lit(8))).cast("int").alias("min_label"),
    )


def current_labels_from_decisions(decisions: DataFrame) -> DataFrame:
    """The current label table from distinct valid decisions."""
    latest = _latest_per_id(decisions).where(F.col("max_label") == F.col("min_label"))
    return latest.select(
        "image_id",
        F.col("max_label").cast("int").alias("label"),
        class_name("max_label").alias("class_name"),
        *indicator_columns("max_label"),
        "labelled_at",
        F.col("revisions").cast("bigint").alias("revisions"),
    )


def current_labels(raw: DataFrame) -> DataFrame:
    """One row per trimmed id with a settled label (see module doc)."""
    return current_labels_from_decisions(label_decisions(raw))


def merge_decisions(existing: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Fold new raw label rows into stored decisions.

    Because decisions are a set and the current label is a function of that
    set, merging batches in any order equals one run over all rows.
    """
    return existing.unionByName(label_decisions(new_raw)).distinct()


def quarantine_label_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that yield no label, with the first reason and copies.

    Reasons in order: ``blank_id``, ``null_indicator``, ``not_one_hot`` and
    ``tied_revision`` (a valid row at its id's latest instant that disagrees
    with another valid row of that instant).
    """
    distinct_rows = raw.groupBy(*RAW_LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = with_validity(distinct_rows)
    any_null = F.lit(False)
    for c in INDICATORS:
        any_null = any_null | F.col(c).isNull()

    ties = (
        _latest_per_id(label_decisions(raw))
        .where(F.col("max_label") != F.col("min_label"))
        .select(F.col("image_id").alias("id"), F.col("labelled_at").alias("tied_at"))
    )
    joined = flagged.join(ties, on="id", how="left")
    reason = (
        F.when(F.col("id") == "", F.lit("blank_id"))
        .when(any_null, F.lit("null_indicator"))
        .when(~F.col("valid"), F.lit("not_one_hot"))
        .when(F.col("labelled_at") == F.col("tied_at"), F.lit("tied_revision"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RAW_LABEL_COLUMNS, "reason", F.col("copies").cast("bigint"))
    )


def label_classes(raw: DataFrame) -> DataFrame:
    """Unvalidated reading of raw indicator rows, as the training loader did.

    class_index is the first maximum of the indicator vector (an all-zero row
    is class 0), null when any indicator is null.
    """
    vec = F.array(*[F.col(c) for c in INDICATORS])
    xs = [F.col(c) for c in INDICATORS]
    any_null = F.lit(False)
    for x in xs:
        any_null = any_null | x.isNull()
    idx = F.lit(len(xs) - 1)
    for i in range(len(xs) - 2, -1, -1):
        cond = F.lit(True)
        for e in xs[:i]:
            cond = cond & (xs[i] > e)
        for later in xs[i + 1:]:
            cond = cond & (xs[i] >= later)
        idx = F.when(cond, F.lit(i)).otherwise(idx)
    class_index = F.when(~any_null, idx).cast("int")
    return (
        raw.select(*RAW_LABEL_COLUMNS)
        .distinct()
        .select(
            "image_id",
            "labelled_at",
            vec.alias("label_vector"),
            class_index.alias("class_index"),
        )
        .select(
            "image_id",
            "labelled_at",
            "label_vector",
            "class_index",
            class_name("class_index").alias("class_name"),
            F.when(
                F.col("class_index").isNotNull(),
                F.array(*[(F.col("class_index") == i).cast("int") for i in range(len(xs))]),
            ).alias("one_hot"),
        )
    )


def test_ids(raw_manifest: DataFrame) -> DataFrame:
    """Trimmed, non-empty test ids with first listing time and copy count."""
    return (
        raw_manifest.withColumn("id", trim_id("image_id"))
        .where(F.col("id") != "")
        .groupBy("id")
        .agg(F.min("listed_at").alias("listed_at"), F.count(F.lit(1)).alias("copies"))
        .withColumnRenamed("id", "image_id")
    )


def clean_test_manifest(raw_manifest: DataFrame, image_ids: DataFrame) -> DataFrame:
    """Test ids with ``has_image`` against the ids of the decoded image table."""
    have = image_ids.select("image_id").distinct().withColumn("has_image", F.lit(True))
    return (
        test_ids(raw_manifest)
        .join(have, on="image_id", how="left")
        .select(
            "image_id",
            "listed_at",
            F.col("copies").cast("bigint"),
            F.coalesce(F.col("has_image"), F.lit(False)).alias("has_image"),
        )
    )


def labelled_ids(raw_labels: DataFrame) -> DataFrame:
    """Trimmed, non-empty ids of the raw label manifest."""
    return raw_labels.select(trim_id("image_id").alias("image_id")).where(F.col("image_id") != "").distinct()


LABELLED_CSV_SCHEMA = "image_id string, healthy int, multiple_diseases int, rust int, scab int"
TEST_CSV_SCHEMA = "image_id string"


# Ids are any text: quotes are doubled inside quoted values, line breaks and outer
# white space stay.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a CSV folder with a header that gives every text back unchanged."""
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read what :func:`write_csv` wrote, or any CSV with doubled quotes.  Values
    may hold line breaks, so one task reads a whole file."""
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def read_manifest_csv(spark, path: str, labelled: bool = True) -> DataFrame:
    """Read a labelled (id and four indicators) or unlabelled (id only)
    manifest CSV with a header, with an explicit schema."""
    return read_csv(spark, path, LABELLED_CSV_SCHEMA if labelled else TEST_CSV_SCHEMA)
