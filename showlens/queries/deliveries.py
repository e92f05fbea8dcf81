"""Queries that profile, validate and merge an incremental delivery of dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.operators import lines
from showlens.operators.facts import as_episodes, deduplicate_titles
from showlens.operators.groups import union_by_name
from showlens.plans import deliveries
from showlens.plans.republish import VersionedPublication, StoredDumps
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, EPISODES_CTE, LINES_CTE
from showlens.sources.keyed import KeyedTable
from showlens.sources.schemas import DUMP_SCHEMAS
from showlens.sources.warehouse import Warehouse


def describe_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its lines."""
    return lines.profile_files(QueryInputs(spark, data_dir).dump_lines)


DESCRIBE_SOURCE_SQL = r"""WITH cells AS (
    SELECT file_name, line_no, len(f) AS width, generate_subscripts(f, 1) AS column_no,
           unnest(f) AS text
    FROM (SELECT *, split(raw_line, chr(9)) AS f FROM dump_lines)),
header AS (SELECT DISTINCT * FROM cells WHERE line_no = 1),
body AS (SELECT *, nullif(nullif(text, '\N'), '') AS value FROM cells WHERE line_no > 1)
SELECT file_name, column_no, header.text AS column_name,
       CASE WHEN bool_and(value SIMILAR TO '-?[0-9]{1,18}') THEN 'bigint'
            WHEN bool_and(value SIMILAR TO '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(body.text) - count(value) AS null_count, count(value) AS value_count
FROM header LEFT JOIN body USING (file_name, width, column_no) GROUP BY ALL"""


def audit_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each delivered file by its header, field counts, keys and numeric fields."""
    return lines.audit_files(QueryInputs(spark, data_dir).dump_lines)


AUDIT_DELIVERED_FILES_SQL = f"""WITH {LINES_CTE}
SELECT dataset, file_name,
       bool_or(d.line_no = 1 AND strlen(d.raw_line) = length(d.raw_line)
               AND lower(d.raw_line) = replace(layouts.header, ' ', chr(9))) AS header_ok,
       count(good) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
       min(d.line_no) FILTER (NOT good) AS first_bad_line,
       count(*) FILTER (good) - count(DISTINCT f[1]) FILTER (good) AS repeated_keys,
       header_ok AND data_lines > 0 AND bad_lines = 0 AS accepted
FROM dump_lines d JOIN layouts USING (dataset) LEFT JOIN lines USING (dataset, file_name, line_id)
GROUP BY dataset, file_name"""


def load_delivered_titles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the delivered titles as typed rows, quarantine malformed lines, and return both."""
    warehouse = Warehouse(spark, store)
    titles = warehouse.log("delivered_titles")
    quarantine = warehouse.log("rejected_lines")
    deliveries.load_delivery(
        QueryInputs(spark, data_dir).dump_lines, "title_basics", titles, quarantine
    )
    loaded = titles.read().withColumn("status", F.lit(lines.LOADED))
    rejected = quarantine.read().filter(F.col("dataset") == "title_basics")
    rejected = rejected.withColumnRenamed("reason", "status")
    columns = DUMP_SCHEMAS["title_basics"].names
    return union_by_name([loaded, rejected]).select("line_id", "status", *columns)


LOAD_DELIVERED_TITLES_SQL = f"""WITH {LINES_CTE}
SELECT line_id,
       CASE WHEN good THEN 'loaded' WHEN len(f) <> 9 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_key' ELSE 'bad_number' END AS status,
       v[1] AS tconst, v[2] AS titletype, v[3] AS primarytitle, v[4] AS originaltitle,
       v[5]::BIGINT AS isadult, v[6]::BIGINT AS startyear, v[7]::BIGINT AS endyear,
       v[8]::BIGINT AS runtimeminutes, v[9] AS genres
FROM (SELECT *, if(good, f, NULL) AS v FROM lines WHERE dataset = 'title_basics')"""


def merge_delivered_episodes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the episodes, upsert the delivery, and return each episode with its merge outcome."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    table = KeyedTable(warehouse, "current_episodes", ["tconst"])
    table.ensure(
        lambda: deliveries.with_null_line_id(deduplicate_titles(inputs.title_episode))
    )
    changes = deliveries.merge_episodes(
        inputs.dump_lines, table, warehouse.log("rejected_lines")
    )
    outcomes = changes.select("episode_id", "outcome")
    merged = as_episodes(table.read()).join(outcomes, "episode_id", "left")
    return merged.fillna({"outcome": "unchanged"})


MERGE_DELIVERED_EPISODES_SQL = f"""WITH {EPISODES_CTE}, {LINES_CTE},
old AS (SELECT DISTINCT episode_id, struct_pack(series_id, season, episode) AS was FROM episodes),
new AS (
    SELECT f[1] AS episode_id,
           arg_max(struct_pack(series_id := f[2], season := try_cast(f[3] AS BIGINT),
                               episode := try_cast(f[4] AS BIGINT)), line_id) AS sent
    FROM lines WHERE dataset = 'title_episode' AND good AND f[2] IS NOT NULL GROUP BY ALL)
SELECT episode_id, unnest(coalesce(sent, was)),
       CASE WHEN old.episode_id IS NULL THEN 'inserted'
            WHEN new.episode_id IS NOT NULL AND sent IS DISTINCT FROM was THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM old FULL JOIN new USING (episode_id)"""


def replace_delivered_credits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the credits, apply the redelivered crew lists, and return added and removed credits."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    table = KeyedTable(warehouse, "current_credits", ["tconst"])
    table.ensure(
        lambda: deliveries.with_null_line_id(
            deliveries.explode_title_credits(inputs.title_crew)
        )
    )
    return deliveries.replace_credits(
        inputs.dump_lines, table, warehouse.log("rejected_lines")
    )


REPLACE_DELIVERED_CREDITS_SQL = f"""WITH {CREDITS_CTE}, {LINES_CTE},
sent AS (
    SELECT arg_max(f, line_id) AS f FROM lines WHERE dataset = 'title_crew' AND good
    GROUP BY lines.f[1]),
new(tconst, role, person_id) AS (
    SELECT f[1], 'director', unnest(split(f[2], ',')) FROM sent
    UNION SELECT f[1], 'writer', unnest(split(f[3], ',')) FROM sent),
old AS (SELECT * FROM all_credits SEMI JOIN sent ON episode_id = f[1])
SELECT *, 'added' AS outcome FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)"""


def republish_after_delivery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the requested series, merge the delivery, republish, and summarize the changes."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    dumps = StoredDumps(warehouse)
    publication = VersionedPublication(warehouse)
    dumps.load(inputs)
    if publication.edition < 0:
        publication.update(dumps, inputs.series_requests)
    dumps.merge(inputs.dump_lines)
    publication.update(dumps, inputs.series_requests)
    return publication.changes_since(0)
