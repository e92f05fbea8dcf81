"""A keyed table whose upsert cost scales with the size of the change, not of the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.operators.groups import null_safe_join
from showlens.operators.screening import split_by_bloom_filter
from showlens.operators.skew import HotKeys, get_shuffle_partitions
from showlens.sources.folders import Folder
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS
from showlens.sources.warehouse import PART_COLUMN, StoredLog, StoredTable, Warehouse

_BUCKET_COLUMN = "bucket"


class KeyedTable:
    """A merge-on-read table: each key's rows come from the latest log part containing that key.

    Each part is bucketed by a hash of the first key column, and lookups scan only the matching
    buckets. The bucket count is fixed to the shuffle partition count at the first write.
    Compaction drops superseded rows. Rows can be upserted but not deleted.

    Set ``bucketed=False`` for a table that is fully scanned after each change, since bucketing
    does not help there. The table then has a single bucket and is written without a shuffle.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        bucketed: bool = True,
    ):
        self._keys = list(keys)
        self._buckets = _BucketedLayout(
            warehouse.folder / name / "layout", self._keys, bucketed
        )
        self._log = StoredLog(warehouse.folder / name, self._current, self._buckets)

    @property
    def version(self) -> int:
        """The latest part number, or -1 before the first commit."""
        return self._log.version

    def exists(self) -> bool:
        return self._log.exists()

    def ensure(self, build: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build`` if it does not exist."""
        if not self.exists():
            self.write(build(), 0)

    def write(self, df: DataFrame, part_no: int | None = None) -> DataFrame:
        """Upsert ``df`` by key as a new part, unless ``part_no`` exists, and return that part."""
        return self._log.append(df, part_no).drop(PART_COLUMN)

    def read(self) -> DataFrame:
        df = self._log.read()
        if self.version > 0:
            candidates_df, unchanged_df = split_by_bloom_filter(
                df, df.filter(F.col(PART_COLUMN) > 0), self._keys
            )
            df = unchanged_df.unionByName(self._current(candidates_df))
        return df.drop(PART_COLUMN)

    def history(self) -> DataFrame:
        """Return all stored rows, including superseded ones not yet removed by compaction."""
        return self._log.read().drop(PART_COLUMN)

    def look_up(
        self, keys_df: DataFrame, before: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on the key columns it contains.

        ``keys_df`` must include the first key column and is evaluated twice. ``before`` limits the
        lookup to earlier parts. ``where`` is an extra key predicate, pushed down to the scan.
        """
        keys = [key for key in self._keys if key in keys_df.columns]
        parts = self._log.parts(before)
        candidates_df = self._buckets.scan(parts, self._buckets.touched_by(keys_df))
        candidates_df = candidates_df if where is None else candidates_df.filter(where)
        # A partial key, such as a reading's episode, is usually skewed. The full key is not.
        join_keys = (
            keys if keys == self._keys else HotKeys.estimated(candidates_df, keys)
        )
        matched_df = null_safe_join(
            candidates_df, keys_df.select(*keys).distinct(), join_keys, "left_semi"
        )
        # A single part, compacted or not, needs no merge: its rows never supersede each other.
        return (self._current(matched_df) if len(parts) > 1 else matched_df).drop(
            PART_COLUMN
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_parts_df = (
            df.filter(F.col(PART_COLUMN) > 0)
            .groupBy(*self._keys)
            .agg(F.max(PART_COLUMN).alias("_last"))
        )
        joined_df = null_safe_join(df, latest_parts_df, self._keys, "left")
        return joined_df.filter(F.col(PART_COLUMN) == F.zeroifnull("_last")).drop(
            "_last"
        )


class _BucketedLayout:
    """Storage layout for a keyed table's parts: one subfolder per bucket, sorted by key.

    A single-row metadata table stores the schema and bucket count.
    """

    def __init__(self, folder: Folder, keys: list[str], bucketed: bool):
        self._record = StoredTable(folder)
        self._keys = keys
        self._several = bucketed
        self._known: tuple[DataFrame, int] | None = None

    def write(self, df: DataFrame, part: Folder) -> DataFrame:
        if not self._record.exists():
            num_buckets = get_shuffle_partitions(df) if self._several else 1
            null_struct = F.lit(None).cast(df.schema.toNullable())
            metadata_df = part.spark.range(0, 1, 1, 1).select(
                null_struct, F.lit(num_buckets)
            )
            self._remember(
                self._record.replace(metadata_df.toDF("row", "buckets")), num_buckets
            )
        if self._layout()[1] > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket())
            # Rebalance to colocate each bucket's rows and split buckets skewed by a hot key.
            df = df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
                _BUCKET_COLUMN, *self._keys
            )
        else:
            # A literal also lets the writer skip sorting by bucket.
            df = df.withColumn(_BUCKET_COLUMN, F.lit(0))
        writer = df.write.options(**COMPACT_WRITE_OPTIONS).partitionBy(_BUCKET_COLUMN)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(part.path)
        return self.scan([part])

    def scan(self, parts: list[Folder], buckets: set[str] | None = None) -> DataFrame:
        if buckets is not None:
            parts = [
                part / name
                for part in parts
                for name in part.children()
                if name in buckets
            ]
        empty_df = self._layout()[0]
        if not parts:
            return empty_df
        reader = empty_df.sparkSession.read.schema(empty_df.schema)
        return reader.parquet(*(part.path for part in parts), recursiveFileLookup=True)

    def touched_by(self, df: DataFrame) -> set[str]:
        """Collect the bucket folder names for ``df``. The result is bounded by the bucket count."""
        return {
            f"{_BUCKET_COLUMN}={row[0]}"
            for row in df.select(self._bucket()).distinct().collect()
        }

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._keys[0]), self._layout()[1])

    def _layout(self) -> tuple[DataFrame, int]:
        if self._known is None:
            metadata_df = self._record.read()
            self._remember(metadata_df, metadata_df.first().buckets)
        return self._known

    def _remember(self, metadata_df: DataFrame, num_buckets: int) -> None:
        self._known = metadata_df.select("row.*").limit(0), num_buckets
