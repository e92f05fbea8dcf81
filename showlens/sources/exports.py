"""Plain Parquet and text exports for downstream consumers."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showlens.concurrency import run_concurrently
from showlens.sources.folders import Folder


def export_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish ``rows`` as ``<output_dir>/<name>.parquet`` and read the export back.

    An existing export is replaced only after the new one is fully written. It is then archived
    under ``_replaced`` for manual rollback or cleanup.
    """
    target = _publish(
        Folder(rows.sparkSession, output_dir), f"{name}.parquet", rows.write.parquet
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def export_text(lines: DataFrame, output_dir: str, name: str) -> None:
    """Publish a single text column like ``export_table``. Row order follows file name order."""
    _publish(Folder(lines.sparkSession, output_dir), f"{name}.txt", lines.write.text)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Export multiple tables concurrently, each under its name."""
    tasks = [
        partial(export_table, rows, output_dir, name) for name, rows in tables.items()
    ]
    run_concurrently(spark, *tasks)


def read_export(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an export, inferring the schema from its files.

    Falls back to the previous export if a run was interrupted while replacing it.
    """
    output = Folder(spark, output_dir)
    file_name = f"{name}.parquet"
    target = output / file_name
    backup = output / "_outgoing" / file_name
    interrupted = not target.exists() and backup.exists()
    return spark.read.parquet((backup if interrupted else target).path)


def _publish(output: Folder, name: str, write: Callable[[str], None]) -> Folder:
    staging = (output / "_staging").fresh(name)
    target = output / name
    backup = output / "_outgoing" / name

    def archive_backup() -> None:
        if backup.exists():
            backup.rename_to((output / "_replaced").create().fresh(name))

    write(staging.path)
    if target.exists():
        archive_backup()
        target.rename_to((output / "_outgoing").create() / name)
    staging.rename_to(target)
    archive_backup()
    return target
