"""Main job: build validated tables, findings and exports from the five dump files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.operators import gates
from showlens.operators.checks import ValidationError
from showlens.operators.facts import EPISODE_COLUMNS, SERIES_KEYS
from showlens.operators.findings import build_findings
from showlens.operators.groups import null_safe_join, union_by_name
from showlens.operators.screening import split_by_bloom_filter
from showlens.operators.skew import HotKeys
from showlens.operators.timeline import rolling_curve
from showlens.plans.build import WarehouseBuild
from showlens.sources.catalog import TsvSource
from showlens.sources.exports import export_table, export_tables, read_export
from showlens.sources.folders import Folder
from showlens.sources.scratch import materialize, scratch_scope
from showlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
FAILED_FACTS = "failed_facts"
FAILED_CREW = "failed_crew"
ROLLING_EXPORT_COLUMNS = (*EPISODE_COLUMNS, "rating", "rolling_avg")
ROW_COUNT_COLUMNS = (
    "series_rows",
    "episode_rows",
    "rating_rows",
    "fact_rows",
    "director_rows",
    "writer_rows",
    "people_rows",
    "exported_rows",
)


@scratch_scope()
def run_series(
    spark: SparkSession,
    dump_dir: str,
    requests: DataFrame | None,
    output_dir: str,
    rebuild: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build, validate and publish the requested series (all series if ``requests`` is ``None``).

    Writes the ``warehouse`` and these Parquet tables to ``output_dir``:

    * ``failures`` and ``low_vote_warnings``: issues reported by the quality gates
    * ``facts``, ``rolling``, ``rolling_curve`` and ``findings``: series that passed both gates
    * ``summary``: each series' status and row counts, which is also returned

    Failed series are reported and excluded. If ``strict`` is set, any failure raises
    ``ValidationError`` before anything is published.
    """
    build = WarehouseBuild(
        TsvSource(spark, dump_dir), get_warehouse(spark, output_dir), requests, rebuild
    )
    build.all_tables()
    if requests is None:
        requests = (
            build.episodes().select(F.col("parenttconst").alias("tconst")).distinct()
        )

    gate_results = GateResults(build, requests)
    (failures, message), _ = run_concurrently(
        spark,
        partial(report_failures, gate_results, output_dir),
        partial(_report_low_votes, build.facts(), gate_results, output_dir),
    )
    if strict and message:
        raise ValidationError(message, failures)

    facts = export_table(
        gate_results.only(build.facts(), PUBLISHED), output_dir, "facts"
    )
    export_tables(spark, build_derived_outputs(build, gate_results, facts), output_dir)
    summary = _with_row_count(gate_results.rows, facts, "exported_rows")
    summary = summary.select(*SERIES_KEYS, "status", *ROW_COUNT_COLUMNS).fillna(0)
    return export_table(summary, output_dir, "summary")


class GateResults:
    """Quality gate results for each requested series of a completed build."""

    def __init__(self, build: WarehouseBuild, requests: DataFrame):
        self.rows, self._long_series = run_concurrently(
            requests.sparkSession,
            lambda: materialize(_evaluate_gates(build, requests), "verdicts"),
            lambda: HotKeys.estimated(build.facts(), SERIES_KEYS),
        )
        # A reused table may contain series that are no longer requested. Their status is null.
        built_series = build.facts().select(*SERIES_KEYS).distinct()
        statuses = null_safe_join(
            built_series, self.rows.select(*SERIES_KEYS, "status"), SERIES_KEYS, "left"
        )
        self._statuses = materialize(statuses, "statuses")

    def only(self, df: DataFrame, *statuses: str) -> DataFrame:
        """Filter ``df``, which must derive from the build's facts, to series with a given status.

        Most series pass, so a Bloom filter limits the shuffle to rows that may need to be excluded.
        """
        is_selected = F.col("status").isin(*statuses).eqNullSafe(True)
        maybe_excluded, included = split_by_bloom_filter(
            df, self._statuses.filter(~is_selected), SERIES_KEYS
        )
        selected_series = self._statuses.filter(is_selected).select(*SERIES_KEYS)
        return included.unionByName(
            null_safe_join(
                maybe_excluded, selected_series, self._long_series, "left_semi"
            )
        )


def report_failures(
    verdicts: GateResults, output_dir: str
) -> tuple[DataFrame, str | None]:
    """Export the failed series and log a summary. Return the exported table and the message."""
    failed_series = verdicts.rows.filter(F.col("status") != PUBLISHED).select(
        *SERIES_KEYS, "status", "failures"
    )
    failures = export_table(failed_series, output_dir, "failures")
    message = gates.describe_failures(failures)
    if message:
        log.error(message)
    return failures, message


def build_derived_outputs(
    build: WarehouseBuild, verdicts: GateResults, facts: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables published alongside the materialized ``facts`` of the passing series."""
    rolling = verdicts.only(build.rolling(), PUBLISHED)
    return {
        "rolling": rolling.select(*ROLLING_EXPORT_COLUMNS),
        "rolling_curve": rolling_curve(rolling),
        "findings": build_findings(
            facts, build.credits_to_rate(), build.people(), rolling
        ),
    }


def get_warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    """Return the run's warehouse, whose tables also include the failed series."""
    return Warehouse(spark, (Folder(spark, output_dir) / "warehouse").path)


def export_all(facts: DataFrame, rolling: DataFrame, output_dir: str) -> None:
    """Export the fact and rolling tables without applying the quality gates."""
    tables = {"facts": facts, "rolling": rolling.select(*ROLLING_EXPORT_COLUMNS)}
    export_tables(facts.sparkSession, tables, output_dir)


def compute_export_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute row counts and sums per exported table and series for downstream reconciliation."""
    exported_dfs = [
        read_export(spark, output_dir, name).withColumn("table_name", F.lit(name))
        for name in ("facts", "rolling")
    ]
    return (
        union_by_name(exported_dfs)
        .groupBy("table_name", *SERIES_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("rating").alias("rating_sum"),
            F.sum("votes").alias("votes_sum"),
            F.sum("rolling_avg").alias("rolling_sum"),
        )
    )


def _evaluate_gates(build: WarehouseBuild, requests: DataFrame) -> DataFrame:
    """Return status and row counts per series. The crew gate applies only if the fact gate passes."""
    episodes = build.episodes()
    quality_counts = gates.compute_series_quality_counts(episodes, build.facts())
    fact_gate = gates.evaluate_fact_gate(requests, build.series(), quality_counts)
    crew_gate = gates.evaluate_crew_gate(
        episodes, build.series_credits(), build.people()
    )
    joined = fact_gate.join(
        crew_gate.withColumnRenamed("passed", "crew_passed"), "series_id", "left"
    )
    failed_facts = ~F.col("passed")
    failed_crew = ~F.col("crew_passed")
    status = (
        F.when(failed_facts, FAILED_FACTS)
        .when(failed_crew, FAILED_CREW)
        .otherwise(PUBLISHED)
    )
    failures = F.when(failed_facts, gates.fact_failure_message()).when(
        failed_crew, gates.crew_failure_message()
    )
    people_rows = F.col("credited_people") - F.col("unresolved_people")
    results = joined.withColumns(
        {"status": status, "failures": failures, "people_rows": people_rows}
    )
    return _with_row_count(results, build.series_of_ratings(), "rating_rows")


def _report_low_votes(facts: DataFrame, verdicts: GateResults, output_dir: str) -> None:
    warnings = verdicts.only(gates.low_vote_warnings(facts), PUBLISHED, FAILED_CREW)
    gates.log_low_vote_warnings(export_table(warnings, output_dir, "low_vote_warnings"))


def _with_row_count(summary: DataFrame, df: DataFrame, count_col: str) -> DataFrame:
    return summary.join(
        df.groupBy(*SERIES_KEYS).agg(F.count("*").alias(count_col)), "series_id", "left"
    )
