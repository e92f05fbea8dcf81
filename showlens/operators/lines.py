"""Parsing, auditing and type inference for files ingested as raw lines (``dump_lines``).

Unlike the dump reader, which fails on the first malformed line, these operators keep every line
and report its validation error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.sources.schemas import DUMP_SCHEMAS
from showlens.sources.tsv import NUMBER_PATTERNS, SEPARATOR, field_value

LOADED = "loaded"
LINE_COLUMNS = ("line_id", "dataset", "file_name", "line_no", "raw_line")


def parse_lines(
    lines: DataFrame, dataset: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse a dataset's data lines, adding a ``status`` and, if it is ``loaded``, typed values.

    Otherwise the status is the first failed check: ``field_count``, ``missing_key`` (a null in the
    key or in ``required_columns``) or ``bad_number``. Fields are mapped by position, not by header.
    """
    data_lines = lines.filter((F.col("dataset") == dataset) & _is_data())
    validated = _split_fields(data_lines).withColumn(
        "status", _line_status(dataset, required_columns)
    )
    return validated.select(*LINE_COLUMNS, "status", *_typed_columns(dataset))


def parse_all_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of all five datasets in one pass, adding a ``status`` to each.

    A line's typed columns are in a struct named after its dataset; the other four structs are null.
    """
    dataset_structs = [
        F.when(F.col("dataset") == name, F.struct(*_typed_columns(name))).alias(name)
        for name in DUMP_SCHEMAS
    ]
    return _with_line_status(lines.filter(_is_data())).select(
        *LINE_COLUMNS, "status", *dataset_structs
    )


def get_loaded_rows(parsed: DataFrame) -> DataFrame:
    """Return line_id and the typed columns of the valid lines from ``parse_lines``."""
    return parsed.filter(F.col("status") == LOADED).drop(*LINE_COLUMNS[1:], "status")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in raw form, with the rejection ``reason``."""
    rejected = parsed.filter(F.col("status") != LOADED)
    return rejected.select(*LINE_COLUMNS, F.col("status").alias("reason"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Audit each file, accepting it if it has the expected header, data, and no malformed lines.

    Duplicate keys are counted but do not reject a file, since a later line is a correction.
    """
    is_loaded = F.col("status") == LOADED
    is_valid = _is_data() & is_loaded
    is_malformed = _is_data() & ~is_loaded
    header_ok = _case_by_dataset(
        {
            name: F.col("raw_line").rlike(rf"(?i)\A{SEPARATOR.join(schema.names)}\z")
            for name, schema in DUMP_SCHEMAS.items()
        }
    )
    file_stats = (
        _with_line_status(lines)
        .groupBy("dataset", "file_name")
        .agg(
            F.bool_or(_is_header() & header_ok).alias("header_ok"),
            F.count_if(_is_data()).alias("data_lines"),
            F.count_if(is_malformed).alias("bad_lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
            (
                F.count_if(is_valid) - F.count_distinct(F.when(is_valid, _field(0)))
            ).alias("repeated_keys"),
        )
    )
    data_ok = (F.col("data_lines") > 0) & (F.col("bad_lines") == 0)
    return file_stats.withColumn("accepted", F.col("header_ok") & data_ok)


def profile_files(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count nulls, for each file's columns.

    Only lines with the same field count as the header are included. Lines are aggregated by field
    count first, so the header is joined to the aggregates rather than to the whole file.
    """
    cells = _split_fields(lines).select(
        "file_name",
        "line_no",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("index", "text"),
    )
    column_key = ["file_name", "width", "index"]
    value = field_value(F.col("text"))
    column_stats = (
        cells.filter(_is_data())
        .groupBy(*column_key)
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count(value).alias("value_count"),
            *(
                F.bool_and(value.rlike(pattern)).alias(dtype)
                for dtype, pattern in NUMBER_PATTERNS.items()
            ),
        )
    )
    candidate_types = [F.when(F.col(dtype), dtype) for dtype in NUMBER_PATTERNS]
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    headers = cells.filter(_is_header()).distinct()
    return (
        headers.join(column_stats, column_key, "left")
        .fillna(0, ["null_count", "value_count"])
        .select(
            "file_name",
            (F.col("index") + 1).cast("long").alias("column_no"),
            F.col("text").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "null_count",
            "value_count",
        )
    )


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_data() -> Column:
    return F.col("line_no") > 1


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.split("raw_line", SEPARATOR))


def _field(index: int) -> Column:
    return field_value(F.get("fields", index))


def _typed_columns(dataset: str) -> list[Column]:
    is_loaded = F.col("status") == LOADED
    return [
        F.when(is_loaded, _field(index).try_cast(column.dataType)).alias(column.name)
        for index, column in enumerate(DUMP_SCHEMAS[dataset])
    ]


def _line_status(dataset: str, required_columns: Sequence[str] = ()) -> Column:
    schema = DUMP_SCHEMAS[dataset]
    status = F.when(F.size("fields") != len(schema), "field_count")
    for name in (schema.names[0], *required_columns):
        status = status.when(_field(schema.names.index(name)).isNull(), "missing_key")
    for index, column in enumerate(schema):
        if pattern := NUMBER_PATTERNS.get(column.dataType.simpleString()):
            status = status.when(~_field(index).rlike(pattern), "bad_number")
    return status.otherwise(LOADED)


def _case_by_dataset(exprs: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("dataset") == name, expr) for name, expr in exprs.items())
    )


def _with_line_status(lines: DataFrame) -> DataFrame:
    status = _case_by_dataset({name: _line_status(name) for name in DUMP_SCHEMAS})
    return _split_fields(lines.filter(F.col("dataset").isin(*DUMP_SCHEMAS))).withColumn(
        "status", status
    )
