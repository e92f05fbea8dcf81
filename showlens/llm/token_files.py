"""Read and write a tokenised corpus as Arrow stream files of fixed-length sequences.

Each file holds a range of documents, concatenated in doc_id order, with this schema:

- input_ids: a fixed-size list of uint16 token IDs, or uint32 for a larger vocabulary
- attention_mask: a fixed-size list of booleans, false only for padding at the end of a file
- doc_ids and doc_ends: the documents that end in this sequence, and their exclusive end offsets

Each task attempt writes to a unique file name, and the Parquet table ``manifest`` lists the files
from committed attempts. A lost executor therefore leaves at most an orphaned file, and the output
folder is complete if and only if its manifest is.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showlens.llm.arrays import pack_bytes, pack_lists
from showlens.llm.tables import KEY_COLUMNS, document_key, sanitize_text
from showlens.llm.tasks import iter_chunks
from showlens.llm.tokenizing import ID_TYPE, shared_encoder
from showlens.operators.skew import get_shuffle_partitions
from showlens.sources.folders import Folder
from showlens.sources.scratch import write_and_read

SEQUENCE_LENGTH = 2048
MANIFEST = "manifest"

_FILE_SCHEMA = "part long, file string, n_sequences long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    files: int | None = None,
) -> DataFrame:
    """Tokenise the documents and write them to a new folder accessible to every executor.

    Returns the manifest: part, file, n_sequences, n_tokens and start (the file's global token
    offset). Writes at most ``files`` files, by default one per shuffle partition.

    Every row, including duplicates, is written and terminated with ``end_id``; a null or empty text
    produces only ``end_id``. Long texts span multiple sequences. Null IDs sort last, duplicate IDs
    are ordered by text hash, and other columns are ignored. Empty input produces no token files
    and an empty manifest.
    """
    folder = Folder(documents.sparkSession, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds token files")
    folder_uri = folder.create().uri()
    worker_encoder = shared_encoder(documents.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = worker_encoder.get()
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid4().hex[:12]}.arrows"
        id_type = pa.uint16() if max(encoder.max_id, end_id) < 2**16 else pa.uint32()
        fs, file_path = _resolve_filesystem(folder_uri, file_name)
        with fs.open_output_stream(file_path) as sink:
            writer = _SequenceWriter(sink, id_type, sequence_length)
            for batch in chain([first_batch], batches):
                for chunk in iter_chunks(batch["text"]):
                    writer.add(
                        batch["doc_id"][chunk],
                        *encoder.encode(batch["text"][chunk], end_id),
                    )
            writer.finish()
        counts = {"n_sequences": writer.sequences, "n_tokens": writer.tokens}
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": file_name, **counts}]
        )

    # Break ties by source partition so a heavily duplicated row is spread across several files.
    sorted_docs = (
        documents.select(
            *document_key(), "doc_id", "text", F.spark_partition_id().alias("source")
        )
        .repartitionByRange(
            files or get_shuffle_partitions(documents), *KEY_COLUMNS, "source"
        )
        .sortWithinPartitions(*KEY_COLUMNS)
        .select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    file_stats = sorted_docs.mapInArrow(write_partition, _FILE_SCHEMA)
    return write_and_read(
        file_stats.withColumn("start", start_offset), folder / MANIFEST
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: doc_id, start (its global token offset) and binary ids."""
    folder = Folder(spark, path)
    folder_uri = folder.uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = _resolve_filesystem(folder_uri, entry["file"])
            with fs.open_input_stream(file_path) as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["start"]
                )

    manifest = spark.read.parquet((folder / MANIFEST).path).select("file", "start")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in a local token file, for use in a training loop.

    The file is memory-mapped, so opening it reads only the batch headers.
    """

    def __init__(self, path: str):
        self._sequences = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return self._sequences.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views of the file."""
        ids = self._sequences["input_ids"][index]
        mask = self._sequences["attention_mask"][index]
        return ids.values.to_numpy(), mask.values


class _SequenceWriter:
    """Packs documents into fixed-length sequences, buffering only the trailing partial sequence."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._id_type, self._length = id_type, length
        self._ids = np.empty(0, ID_TYPE)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.sequences = self.tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate((self._ends, len(self._ids) + bounds[1:]))
        self._ids = np.concatenate((self._ids, token_ids))
        self._write(len(self._ids) - len(self._ids) % self._length)

    def finish(self) -> None:
        self._write(len(self._ids))
        self._stream.close()

    def _write(self, num_tokens: int) -> None:
        if not num_tokens:
            return
        ids = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        num_rows = len(ids) // self._length
        num_complete_docs = self._ends.searchsorted(num_tokens, "right")
        last_rows, last_positions = np.divmod(
            self._ends[:num_complete_docs] - 1, self._length
        )
        row_bounds = last_rows.searchsorted(np.arange(num_rows + 1))
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(ids).cast(self._id_type), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, self._length
            ),
            pack_lists(self._doc_ids[:num_complete_docs], row_bounds),
            pack_lists((last_positions + 1).astype(np.int32), row_bounds),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = (
            self._ids[num_tokens:],
            self._ends[num_complete_docs:] - num_tokens,
        )
        self._doc_ids = self._doc_ids[num_complete_docs:]
        self.sequences += num_rows
        self.tokens += num_tokens


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], offset: int
) -> Iterator[pa.RecordBatch]:
    """Rebuild documents from packed sequences, dropping the padding after the last document."""
    ids = np.empty(0, ID_TYPE)
    for batch in batches:
        doc_ends = batch["doc_ends"]
        length = batch["input_ids"].type.list_size
        row_starts = len(
            ids
        ) + length * doc_ends.value_parent_indices().to_numpy().astype(np.int64)
        bounds = np.concatenate(([0], row_starts + doc_ends.flatten().to_numpy()))
        ids = np.concatenate((ids, batch["input_ids"].flatten().to_numpy()))
        columns = [
            batch["doc_ids"].flatten(),
            offset + bounds[:-1],
            pack_bytes(ids, bounds),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])
        ids = ids[bounds[-1] :]
        offset = offset + bounds[-1]


def _resolve_filesystem(folder_uri: str, file_name: str) -> tuple[FileSystem, str]:
    """Return a file's Arrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(
        f"{folder_uri.replace('s3a://', 's3://', 1)}/{file_name}"
    )
