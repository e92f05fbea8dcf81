"""Catalog input tables, resolved by name within a folder and loaded lazily."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from showlens.sources.folders import Folder
from showlens.sources.schemas import DUMP_SCHEMAS, SCHEMAS
from showlens.sources.tsv import read_tsv

BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024


def _table(name: str) -> property:
    return property(lambda source: source.read(name))


class Source(ABC):
    """Base class for reading the five dump tables from a folder."""

    title_basics = _table("title_basics")
    title_episode = _table("title_episode")
    title_ratings = _table("title_ratings")
    title_crew = _table("title_crew")
    name_basics = _table("name_basics")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""


class TsvSource(Source):
    """Reads the published TSV dumps, such as ``title.basics.tsv.gz``, each a file or a folder."""

    def path_of(self, name: str) -> str:
        return (self.folder / f"{name.replace('_', '.')}.tsv.gz").path

    def read(self, name: str) -> DataFrame:
        return read_tsv(self.spark, self.path_of(name), DUMP_SCHEMAS[name])


class ParquetSource(Source):
    """Reads dumps and feeds stored as Parquet, such as ``title_basics.parquet``."""

    series_requests = _table("series_requests")
    rating_updates = _table("rating_updates")
    dump_lines = _table("dump_lines")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            (self.folder / f"{name}.parquet").path
        )

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream.

        A backlog is split into micro-batches, sized by default from the shuffle partition count.
        """
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_bytes = bytes_per_batch or num_partitions * BATCH_BYTES_PER_PARTITION
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes
        )
        # Use a glob so the file stream source accepts a single file as well as a folder.
        return reader.parquet((self.folder / f"{{{name}.parquet}}").path)
