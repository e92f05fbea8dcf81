"""Read and write TSV dumps: gzipped UTF-8 with a header, ``\\N`` for null and no quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEPARATOR = "\t"
NULL_MARKER = "\\N"

# Regexes for numeric types, narrowest type first. Eighteen digits always fit in a bigint.
NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]{1,18}(\.[0-9]+)?\z",
}
# Dumps written by Spark may also contain 19-digit integers and scientific notation.
_DUMP_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,19}\z",
    "double": r"\A-?[0-9]{1,18}(\.[0-9]+(E-?[0-9]{1,2})?)?\z",
}

# Spark cannot disable quoting (an empty option means NUL), so the quote character is set to a
# line break, which no field can contain.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "nullValue": NULL_MARKER,
    "header": True,
    "quote": "\r",
}


def field_value(text: Column) -> Column:
    """Return the field's text, or null if it is empty or the null marker."""
    return F.when(~text.isin("", NULL_MARKER), text)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dump file or a folder of dump files.

    A header mismatch, wrong field count or malformed number fails the read, regardless of later
    projections and filters. Gzip is not splittable, so deliver large dumps as multiple files.
    """
    # Spark does not validate pruned columns. Read each line as a single column named after the
    # full header, then emit the parsed row from a generator, which Spark never optimizes away.
    line_schema = StructType().add(SEPARATOR.join(schema.names), "string")
    options = {**_CSV_OPTIONS, "sep": "\n", "nullValue": "", "enforceSchema": False}
    lines_df = spark.read.options(**options).schema(line_schema).csv(path).toDF("line")
    fields_df = lines_df.withColumn("fields", F.split("line", SEPARATOR))

    error = F.when(F.size("fields") != len(schema), f"not {len(schema)} fields")
    values = []
    for index, field in enumerate(schema):
        text = field_value(F.get("fields", index))
        values.append(text.try_cast(field.dataType).alias(field.name))
        if pattern := _DUMP_NUMBER_PATTERNS.get(field.dataType.simpleString()):
            is_number = text.rlike(pattern) & text.try_cast(field.dataType).isNotNull()
            error = error.when(
                text.isNotNull() & ~is_number, f"{field.name} is no number"
            )
    error_message = F.format_string(
        "MALFORMED line in %s, %s: %s", F.lit(str(path)), error, "line"
    )
    row = F.when(error.isNull(), F.array(F.struct(*values))).otherwise(
        F.raise_error(error_message)
    )
    return fields_df.select(F.inline(row))


def infer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump with an unknown schema, inferring column types from all rows."""
    df = spark.read.options(**_CSV_OPTIONS, inferSchema=True, samplingRatio=1.0).csv(
        path
    )
    long_casts = {
        name: F.col(f"`{name}`").cast("long")
        for name, dtype in df.dtypes
        if dtype == "int"
    }
    return df.withColumns(long_casts).toDF(*(name.lower() for name in df.columns))


def write_tsv(df: DataFrame, path: str) -> None:
    """Write dump files to a new folder. Values must not contain tabs or line breaks."""
    df.write.options(
        **_CSV_OPTIONS,
        compression="gzip",
        emptyValue="",
        comment="\n",  # Otherwise a line that starts with "#" is quoted.
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
