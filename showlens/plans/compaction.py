"""Compact a fact table built from small appends so that one series can be read without a full scan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlens.operators.facts import FACT_COLUMNS, laid_out
from showlens.sources.warehouse import StoredLog, Warehouse


def get_fact_log(warehouse: Warehouse) -> StoredLog:
    """Return the append-only fact table. Compaction sorts it by series and watch order."""
    return warehouse.log("appended_facts", fold=laid_out)


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Compact the fact log and return each fact with its new file and row number.

    Readers continue to see the appended parts until the rewrite completes.
    """
    table = get_fact_log(warehouse)
    table.compact()
    # Spark file names contain the index of the writing task and that task's file counter.
    indices = (
        F.regexp_extract("_metadata.file_name", r"part-(\d+)-.*c(\d+)\.", n)
        for n in (1, 2)
    )
    facts = table.read().select(
        F.struct(*(index.cast("long") for index in indices)).alias("file"),
        (F.col("_metadata.row_index") + 1).alias("row_no"),
        *FACT_COLUMNS,
    )
    # The unpartitioned window is safe because there is only one row per file.
    file_no = F.row_number().over(Window.orderBy("file")).cast("long")
    files = facts.select("file").distinct().withColumn("file_no", file_no)
    return facts.join(files, "file").select("file_no", "row_no", *FACT_COLUMNS)
