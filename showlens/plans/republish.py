"""Incremental job: merge a delivery, revalidate every series, and publish those that pass.

A series that fails validation after a delivery keeps its outputs from the last version that passed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.operators.facts import FACT_COLUMNS, SERIES_KEYS
from showlens.operators.groups import salted_join, union_by_name
from showlens.operators.screening import split_by_bloom_filter
from showlens.plans.build import WarehouseBuild
from showlens.plans.deliveries import merge_dump, with_null_line_id
from showlens.plans.series_run import (
    PUBLISHED,
    GateResults,
    build_derived_outputs,
    report_failures,
)
from showlens.sources.catalog import Source
from showlens.sources.keyed import KeyedTable
from showlens.sources.schemas import DUMP_SCHEMAS
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, materialize, scratch_scope
from showlens.sources.warehouse import Warehouse


class StoredDumps(Source):
    """The five dumps, stored as keyed tables that deliveries are merged into."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder.path)
        self._warehouse = warehouse
        self._tables = {
            name: KeyedTable(
                warehouse, f"dumps/{name}", schema.names[:1], bucketed=False
            )
            for name, schema in DUMP_SCHEMAS.items()
        }

    @property
    def revision(self) -> int:
        """The sum of the table versions. Starts at 0 and increases when a merge changes a table."""
        return sum(table.version for table in self._tables.values())

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read().drop("line_id")

    def load(self, source: Source) -> None:
        """Load any dumps not yet stored. Empty strings become null, as they do in a delivery."""

        def load_table(name: str) -> None:
            self._tables[name].ensure(
                lambda: with_null_line_id(source.read(name).replace("", None))
            )

        run_concurrently(
            self.spark, *(partial(load_table, name) for name in self._tables)
        )

    @scratch_scope()
    def merge(self, lines: DataFrame) -> None:
        """Merge a delivery, quarantining malformed lines in the ``rejected/<dataset>`` logs."""
        merge_tasks = (
            partial(
                merge_dump, lines, name, table, self._warehouse.log(f"rejected/{name}")
            )
            for name, table in self._tables.items()
        )
        run_concurrently(self.spark, *merge_tasks)


class VersionedPublication:
    """Versioned snapshots of the facts, rolling, rolling_curve, findings and statuses tables.

    The statuses table is written last and acts as the commit marker. Readers therefore see all
    outputs change atomically, and an interrupted publish leaves the previous version in place.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._statuses = warehouse.table("published/statuses")

    @property
    def edition(self) -> int:
        """The latest published version (the dump revision it was built from), or -1 if none."""
        return self._statuses.version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        table = self._warehouse.table(f"published/{name}")
        return table.read(self.edition if version is None else version)

    @scratch_scope()
    def update(self, dumps: StoredDumps, requests: DataFrame) -> None:
        """Publish the requested series, unless the current dump revision is already published."""
        spark, version = dumps.spark, dumps.revision
        if version <= self.edition:
            return
        build = WarehouseBuild(dumps, Warehouse(spark), requests)
        build.all_tables()
        gate_results = GateResults(build, requests)
        report_failures(gate_results, self._warehouse.folder.path)
        passed_series = gate_results.rows.filter(F.col("status") == PUBLISHED).select(
            *SERIES_KEYS
        )
        retained_series = (
            self._served_except(passed_series) if self.edition >= 0 else None
        )

        def publish_table(name: str, df: DataFrame) -> None:
            if retained_series is not None:
                previous_df, _ = split_by_bloom_filter(
                    self.read(name), retained_series, SERIES_KEYS
                )
                df = df.unionByName(
                    salted_join(previous_df, retained_series, SERIES_KEYS, "left_semi")
                )
            self._warehouse.table(f"published/{name}").ensure(lambda: df, version)

        facts = materialize(
            gate_results.only(build.facts(), PUBLISHED),
            "facts",
            **COMPACT_WRITE_OPTIONS,
        )
        outputs = {"facts": facts, **build_derived_outputs(build, gate_results, facts)}
        run_concurrently(
            spark, *(partial(publish_table, name, df) for name, df in outputs.items())
        )
        self._statuses.ensure(
            lambda: gate_results.rows.select(*SERIES_KEYS, "status"), version
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return each series' old and new status, which version is served, and output metrics."""
        previous_statuses = self.read("statuses", version).toDF(
            *SERIES_KEYS, "status_before"
        )
        summary = self.read("statuses").toDF(*SERIES_KEYS, "status_after")
        facts = self.read("facts")
        # Facts are unique within a version, so a row that appears only once in the union has changed.
        fact_counts = (
            union_by_name([self.read("facts", version), facts])
            .groupBy(*FACT_COLUMNS)
            .count()
        )
        per_series_dfs = [
            previous_statuses,
            facts.groupBy(*SERIES_KEYS).agg(
                F.count("*").alias("exported_rows"), F.avg("rating").alias("avg_rating")
            ),
            self.read("findings")
            .groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("finding_rows")),
            fact_counts.filter(F.col("count") == 1)
            .groupBy(*SERIES_KEYS)
            .agg(F.count_distinct("episode_id").alias("changed_episodes")),
        ]
        for df in per_series_dfs:
            summary = summary.join(df, "series_id", "left")
        served_version = F.coalesce(
            *(
                F.when(F.col(f"status_{label}") == PUBLISHED, label)
                for label in ("after", "before")
            )
        )
        return summary.fillna(
            0, ["exported_rows", "finding_rows", "changed_episodes"]
        ).select(
            *(*SERIES_KEYS, "status_before", "status_after"),
            served_version.alias("served"),
            *("exported_rows", "avg_rating", "finding_rows", "changed_episodes"),
        )

    def _served_except(self, passed_series: DataFrame) -> DataFrame:
        """Return published series not in ``passed_series``, whose outputs are carried forward."""
        published_series = self.read("facts").select(*SERIES_KEYS).distinct()
        return materialize(
            published_series.join(passed_series, "series_id", "left_anti"), "held"
        )
