"""Spark helpers shared by the operators, for keying documents and passing input rows through."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.operators.groups import null_safe_join
from showlens.operators.skew import SALT_COLUMN, HotKeys
from showlens.sources.scratch import materialize_job_result

# The input row is packed into one struct so its column names cannot collide with internal columns.
ROW = "row"
# Composite key that identifies documents and orders the corpus, even with null or duplicate IDs.
KEY_COLUMNS = ["id", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def pack_row() -> Column:
    """Pack all columns into the ``ROW`` struct."""
    return F.struct("*").alias(ROW)


def unpack_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``ROW`` struct and add ``results``, replacing any columns of the same name."""
    names = rows.schema[ROW].dataType.names
    columns = {name.lower(): F.col(ROW)[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in results.items()}
    return rows.select(*columns.values())


def document_key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions: doc_id, with nulls sorting last, and a text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64("text").alias("digest")]


def join_texts(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``text`` to ``keys_df``, which must be unique on ``KEY_COLUMNS``."""
    return (
        documents.select(*document_key(), "text")
        .dropDuplicates(KEY_COLUMNS)
        .join(keys_df, KEY_COLUMNS)
    )


def left_join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Pack documents as ``ROW`` and left-join ``results``, which is unique on ``KEY_COLUMNS``."""
    df = documents.select(*document_key(), pack_row())
    hot_keys = HotKeys.estimated(df, ["id"])
    join_keys = [*hot_keys.join_keys, "digest"]
    return null_safe_join(
        hot_keys.scatter(df), hot_keys.replicate(results), join_keys, "left"
    ).drop(SALT_COLUMN)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def collect_sample(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``draw`` as a sorted Arrow table."""
    return rows.orderBy("draw").limit(max_rows).toArrow().combine_chunks()


def materialize_step(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Write a job's result to the shared folder and delete its scratch tables and shuffle files."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_job_result(spark, label, job)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
