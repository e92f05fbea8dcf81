"""Small test corpora. All text is synthetic, including the low-quality samples."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "digest",
    "hash",
    "prefix",
    "spans",
    "statistics",
    "found",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "it's we'll I'M 'tis ''s 's's don't  'd",
    "two  spaces \n\n and a tail  ",
    "naïve café İstanbul ΟΔΟΣ   nbsp  x  y 　z\x85 \x1c",
    "日本語のテキスト 👩‍👩‍👧 ٣ ½ 1234567",
    "nul\x00byte # ! <|endoftext|> after",
]


def make_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    """Generate ``count`` words as sentences of up to twelve words, one per line."""
    words = make_words(seed, count)
    return "\n".join(
        f"{' '.join(words[i : i + 12])}.".capitalize() for i in range(0, count, 12)
    )


def junk(seed: int, count: int = 80) -> str:
    """Generate one of four kinds of boilerplate or spam, selected by ``seed``."""
    words = make_words(seed, count)
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: count // 8] for _ in range(8)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge-case and very long texts, null IDs, a duplicate row, and one ID with two texts."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), "x" * 20_000]
    null_id_rows = [(None, prose(2)), (None, prose(3)), (None, None)]
    duplicate_id_rows = [(70, prose(4)), (70, prose(4)), (71, prose(5)), (71, prose(6))]
    return [*enumerate(texts, -3), *null_id_rows, *duplicate_id_rows]


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a local DataFrame via Arrow, which Spark reads without starting Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
