"""Stream dump lines into five typed tables and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.operators.groups import union_by_name
from showlens.operators.lines import LINE_COLUMNS, LOADED, parse_all_lines
from showlens.sources.schemas import DUMP_SCHEMAS
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob

FOLDER = "ingested"
QUARANTINE = "quarantine"


class DumpIngest(StreamJob):
    """Writes each data line exactly once, to its dataset's table or to the quarantine table.

    A single query reads and parses each micro-batch once. The six tables are partitions of one
    sink, so a batch commits atomically across them. Each table's columns are nested in a struct
    named after the table.
    """

    def __init__(self, lines: DataFrame, warehouse: Warehouse):
        super().__init__(warehouse)
        is_loaded = F.col("status") == LOADED
        quarantine_record = F.struct(*LINE_COLUMNS[1:], F.col("status").alias("reason"))
        self._rows = parse_all_lines(lines).select(
            "line_id",
            *DUMP_SCHEMAS,
            F.when(~is_loaded, quarantine_record).alias(QUARANTINE),
            F.when(is_loaded, F.col("dataset")).otherwise(QUARANTINE).alias("table"),
        )

    def table(self, name: str) -> DataFrame:
        """Return a dataset's typed rows, or the ``QUARANTINE`` rows, with their ``line_id``."""
        stored_df = self._read_files(self._rows, FOLDER)
        return stored_df.filter(F.col("table") == name).select("line_id", f"{name}.*")

    def result(self) -> DataFrame:
        """Count loaded and quarantined rows per dataset, plus distinct keys and nulls loaded."""
        loaded_dfs = [
            self.table(name).select(
                F.lit(name).alias("dataset"),
                F.col(schema.names[0]).alias("key"),
                sum(F.isnull(column).cast("long") for column in schema.names).alias(
                    "nulls"
                ),
            )
            for name, schema in DUMP_SCHEMAS.items()
        ]
        lines = union_by_name(
            [*loaded_dfs, self.table(QUARANTINE).select("dataset")]
        ).fillna({"nulls": 0})
        return lines.groupBy("dataset").agg(
            F.count("key").alias("loaded_rows"),
            F.count_if(F.isnull("key")).alias("quarantined_rows"),
            F.count_distinct("key").alias("distinct_keys"),
            F.sum("nulls").alias("null_fields"),
        )

    def _writers(self) -> list[DataStreamWriter]:
        return [self._to_files(self._rows, FOLDER).partitionBy("table")]
