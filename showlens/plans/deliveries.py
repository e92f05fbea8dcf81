"""Apply incremental deliveries of dump lines to stored tables.

For each key, the valid line with the highest ``line_id`` is kept. The tables record that ID, so
deliveries can be replayed or arrive out of order, and only keys with newer lines are written.
Each malformed line is appended once to a quarantine log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.functions.lists import all_items
from showlens.operators.credits import explode_roles
from showlens.operators.facts import EPISODE_COLUMNS, as_episodes, deduplicate_titles
from showlens.operators.groups import latest_per_key, union_by_name
from showlens.operators.lines import get_loaded_rows, parse_lines, get_rejected_lines
from showlens.operators.screening import split_by_bloom_filter
from showlens.sources.keyed import KeyedTable
from showlens.sources.schemas import DUMP_SCHEMAS
from showlens.sources.scratch import materialize
from showlens.sources.warehouse import StoredLog

CREDIT_KEY = ["tconst", "role", "person_id"]
# Non-key columns that a line must have to be merged, by dataset.
REQUIRED_COLUMNS: dict[str, Sequence[str]] = {"title_episode": ["parenttconst"]}


def load_delivery(
    lines: DataFrame, dataset: str, table: StoredLog, quarantine: StoredLog
) -> None:
    """Append a dataset's valid lines to a typed table without deduplicating by key."""
    parsed = parse_lines(lines, dataset)
    run_concurrently(
        lines.sparkSession,
        lambda: table.append_unseen(get_loaded_rows(parsed), "line_id"),
        lambda: quarantine.append_unseen(get_rejected_lines(parsed), "line_id"),
    )


def with_null_line_id(df: DataFrame) -> DataFrame:
    """Add a null ``line_id`` to the rows of an initial load, so any delivered line supersedes them."""
    return df.withColumn("line_id", F.lit(None).cast("long"))


def merge_dump(
    lines: DataFrame, dataset: str, table: KeyedTable, quarantine: StoredLog
) -> None:
    """Upsert a dataset's lines into the table for that dump."""
    key = DUMP_SCHEMAS[dataset].names[0]
    latest = _materialize_latest_lines(lines, dataset, quarantine)
    # line_id increases monotonically per key, so superseded rows do not affect the result.
    history, _ = split_by_bloom_filter(
        table.history().filter(F.isnotnull("line_id")), latest, [key]
    )
    updates = _filter_newer_lines(history, latest, key)
    if not updates.isEmpty():
        table.write(updates)


def merge_episodes(
    lines: DataFrame, table: KeyedTable, quarantine: StoredLog
) -> DataFrame:
    """Upsert new, renumbered and moved episodes into a table of distinct ``title_episode`` rows.

    Returns the changed episodes with ``outcome`` set to ``inserted`` or ``updated``.
    """
    updates, replaced = _prepare_upsert(lines, "title_episode", table, quarantine)
    row = F.struct(*EPISODE_COLUMNS)
    outcome = F.when(F.isnull("was"), "inserted").when(F.col("was") != row, "updated")
    old_episodes = as_episodes(replaced).select("episode_id", row.alias("was"))
    joined = as_episodes(updates).join(old_episodes, "episode_id", "left")
    changes = materialize(
        joined.select(*EPISODE_COLUMNS, outcome.alias("outcome")).dropna(
            subset="outcome"
        ),
        "episode-changes",
    )
    if not updates.isEmpty():
        table.write(updates)
    return changes


def explode_title_credits(title_crew: DataFrame) -> DataFrame:
    """Explode crew lists to one row per title, role and person, preserving the other columns."""

    def parse_distinct_items(list_column: str) -> Column:
        return F.array_distinct(all_items(list_column))

    return explode_roles(deduplicate_titles(title_crew), parse_distinct_items)


def get_stored_credits(df: DataFrame) -> DataFrame:
    """Select the credits from the table maintained by ``replace_credits``, excluding marker rows."""
    return df.filter(F.col("role").isNotNull()).select(*CREDIT_KEY)


def replace_credits(
    lines: DataFrame, table: KeyedTable, quarantine: StoredLog
) -> DataFrame:
    """Overwrite the credits of each redelivered title, leaving other titles unchanged.

    Returns the changed credits with ``outcome`` set to ``added`` or ``removed``.
    """
    updates, replaced = _prepare_upsert(lines, "title_crew", table, quarantine)
    old_credits = get_stored_credits(replaced).withColumn("before", F.lit(True))
    new_credits = explode_title_credits(updates).withColumn("after", F.lit(True))
    outcome = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    joined = old_credits.join(new_credits, CREDIT_KEY, "full").select(
        *CREDIT_KEY, outcome.alias("outcome")
    )
    changes = materialize(joined.dropna(subset="outcome"), "credit-changes")
    if not updates.isEmpty():
        # A marker row with a null role records the title's line_id even if all its credits are removed.
        table.write(
            union_by_name(
                [explode_title_credits(updates), updates.select("tconst", "line_id")]
            )
        )
    return changes


def _prepare_upsert(
    lines: DataFrame, dataset: str, table: KeyedTable, quarantine: StoredLog
) -> tuple[DataFrame, DataFrame]:
    """Quarantine malformed lines, then return the lines to upsert and the stored rows they replace."""
    key = DUMP_SCHEMAS[dataset].names[0]
    latest = _materialize_latest_lines(lines, dataset, quarantine)
    stored = materialize(table.look_up(latest), "replaced")
    updates = _filter_newer_lines(stored, latest, key)
    return updates, stored.join(updates.select(key), key, "left_semi")


def _materialize_latest_lines(
    lines: DataFrame, dataset: str, quarantine: StoredLog
) -> DataFrame:
    """Quarantine malformed lines and materialize the latest valid line per key."""
    keys = DUMP_SCHEMAS[dataset].names[:1]
    parsed = parse_lines(lines, dataset, REQUIRED_COLUMNS.get(dataset, ()))
    latest, _ = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            latest_per_key(get_loaded_rows(parsed), keys, ["line_id"]), "delivered"
        ),
        lambda: quarantine.append_unseen(get_rejected_lines(parsed), "line_id"),
    )
    return latest


def _filter_newer_lines(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    last_applied = stored.groupBy(key).agg(F.max("line_id").alias("applied"))
    is_newer = F.isnull("applied") | (F.col("line_id") > F.col("applied"))
    return latest.join(last_applied, key, "left").filter(is_newer).drop("applied")
