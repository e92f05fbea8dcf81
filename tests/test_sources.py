"""Tests for dump files, warehouse tables, exports and the scratch directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.sources.exports import export_table, read_export
from showlens.sources.folders import Folder
from showlens.sources.schemas import SCHEMAS
from showlens.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    LoopState,
    materialize,
    scratch_folder,
    scratch_scope,
)
from showlens.sources.tsv import infer_tsv, read_tsv, write_tsv
from showlens.sources.warehouse import Warehouse
from tests.catalogs import make_title, tsv_line
from tests.comparison import assert_rows_equal

# Synthetic titles that a CSV reader might quote, unescape, trim, skip or cast.
EDGE_CASE_STRINGS = [
    '"open',
    '"both"',
    " pad ",
    "end\\",
    "x \\N",
    "NULL",
    "0412",
    "#1",
    "\0",
    "ホ",
]
INVALID_NUMERIC_STRINGS = ["8.5f", "7d", "NaN", "Inf"]
RATINGS_HEADER = "tconst\taverageRating\tnumVotes"


def write_gzip_file(path, *lines):
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def make_failing_df(spark):
    return spark.range(10, numPartitions=2).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )


def test_tsv_round_trip_preserves_text_verbatim(spark, tmp_path):
    schema = SCHEMAS["title_basics"]
    rows = [make_title(text, None, text, genres=text) for text in EDGE_CASE_STRINGS]
    write_tsv(
        spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "dump")
    )

    contents = [
        gzip.decompress(part.read_bytes()).decode()
        for part in tmp_path.glob("dump/*.gz")
    ]
    assert {text.split("\n")[0] for text in contents} == {tsv_line(schema.names)}
    assert {line for text in contents for line in text.split("\n")[1:-1]} == set(
        map(tsv_line, rows)
    )
    assert_rows_equal(read_tsv(spark, str(tmp_path / "dump"), schema), rows)


def test_null_marker_and_empty_fields_are_read_as_null(spark, tmp_path):
    path = write_gzip_file(
        tmp_path / "crew.tsv.gz", "tconst\tdirectors\twriters", "tt1\t\t\\N"
    )
    assert_rows_equal(
        read_tsv(spark, path, SCHEMAS["title_crew"]), [("tt1", None, None)]
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["tconst\tnumVotes\taverageRating", "tt1\t8\t9"], "header does not conform"),
        ([RATINGS_HEADER, "tt1\t8.0\tmany"], "MALFORMED"),
        ([RATINGS_HEADER, "tt1\t8.0"], "MALFORMED"),
        ([RATINGS_HEADER, "tt1\t8.0\t1\t"], "not 3 fields"),
        ([RATINGS_HEADER, f"tt1\t8.0\t{2**63}"], "numvotes is no number"),
        *(
            ([RATINGS_HEADER, f"tt1\t{text}\t1"], "no number")
            for text in INVALID_NUMERIC_STRINGS
        ),
    ],
)
def test_read_fails_on_malformed_dump(spark, tmp_path, lines, complaint):
    df = read_tsv(
        spark,
        write_gzip_file(tmp_path / "ratings.tsv.gz", *lines),
        SCHEMAS["title_ratings"],
    )
    for action in (
        df.collect,
        df.count,
        df.select("tconst").filter("tconst = 'tt2'").collect,
    ):
        with pytest.raises(Exception, match=complaint):
            action()


def test_schema_inference_handles_leading_nulls_and_type_change_in_last_row(
    spark, tmp_path
):
    lines = ["Late\tReal\tText", *["\\N\t1\t1"] * 3000, "7\t1.5\tone"]
    inferred_df = infer_tsv(spark, write_gzip_file(tmp_path / "unknown.tsv.gz", *lines))
    assert inferred_df.dtypes == [
        ("late", "bigint"),
        ("real", "double"),
        ("text", "string"),
    ]


def test_completed_table_is_not_rebuilt(spark, warehouse):
    warehouse.table("t").ensure(lambda: spark.range(3))
    reopened_warehouse = Warehouse(spark, warehouse.folder.path)
    assert (
        reopened_warehouse.table("t").ensure(lambda: pytest.fail("built again")).count()
        == 3
    )


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark))
    assert table.read().count() == 3


def test_run_deletes_only_its_own_superseded_versions(spark, warehouse, tmp_path):
    Warehouse(spark, warehouse.folder.path).table("t").replace(spark.range(1))
    table = warehouse.table("t")
    for _ in range(4):
        table.replace(spark.range(1))
    assert sorted(int(path.name[:6]) for path in tmp_path.glob("warehouse/t/*")) == [
        0,
        3,
        4,
    ]


def test_log_append_is_idempotent_per_part_number(spark, warehouse):
    log = warehouse.log("log")
    for start, part_no in [(0, 0), (1, 1), (99, 1)]:
        log.append(spark.range(start, start + 1), part_no)
    assert_rows_equal(log.read(), [(0, 0), (1, 1)])
    assert_rows_equal(log.read(before=1), [(0, 0)])


def test_compaction_merges_older_parts_and_keeps_latest_replayable(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("showlens.sources.warehouse.PARTS_PER_COMPACTION", 2)
    log = warehouse.log("log", fold=lambda df: df.filter("id <> 1"))
    for part_no in [*range(7), 6]:
        log.append(spark.range(part_no, part_no + 1), part_no)
    assert_rows_equal(
        log.read(), [(part_no, part_no) for part_no in (0, 2, 3, 4, 5, 6)]
    )
    assert log.read(before=6).count() == 5
    assert sorted(int(part.name[:6]) for part in tmp_path.glob("warehouse/log/0*")) == [
        3,
        4,
        5,
        6,
    ]


def test_append_unseen_skips_existing_keys(spark, warehouse):
    log = warehouse.log("log")
    for end in (2, 3, 3):
        log.append_unseen(spark.range(end), "id")
    assert_rows_equal(log.read().select("id"), [(0,), (1,), (2,)])


def test_export_replaces_previous_version_only_on_success(spark, tmp_path):
    output = str(tmp_path / "new" / "folder")
    export_table(spark.range(5), output, "ids")
    with pytest.raises(Exception, match="is not true"):
        export_table(make_failing_df(spark), output, "ids")
    assert read_export(spark, output, "ids").count() == 5

    export_table(spark.range(2), output, "ids")
    assert read_export(spark, output, "ids").count() == 2
    assert spark.read.parquet(f"{output}/_replaced/*").count() == 5


def test_interrupted_swap_preserves_previous_export(spark, tmp_path, monkeypatch):
    def fail_on_staging_rename(source, target, rename=Folder.rename_to):
        if "_staging" in source.path:
            raise OSError("stopped")
        rename(source, target)

    export_table(spark.range(5), str(tmp_path), "ids")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "rename_to", fail_on_staging_rename)
        export_table(spark.range(2), str(tmp_path), "ids")
    assert read_export(spark, tmp_path, "ids").count() == 5
    assert export_table(spark.range(3), str(tmp_path), "ids").count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "ids").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_loop_state_retains_only_latest_checkpoint(spark):
    state, df = LoopState("counting"), spark.range(1)
    for _ in range(3):
        df = state.save(df.select((F.col("id") + 1).alias("id")))
    assert_rows_equal(df, [(3,)])
    assert len(list(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).glob("*/counting-*"))) == 1


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    def create_dir():
        return scratch_folder(spark, "scoped").create()

    existing_dir = create_dir()
    with scratch_scope():
        scoped_dirs = [create_dir(), *run_concurrently(spark, create_dir, create_dir)]
    assert existing_dir.exists() and create_dir().exists()
    assert not any(directory.exists() for directory in scoped_dirs)
