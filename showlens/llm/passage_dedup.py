"""Deduplicate long passages across a corpus, at any position within a document.

1. Find matches of half the minimum length between neighbours in a sparse suffix array.
2. Extend each match left and right. An excerpt of the earlier document around the match is joined
   to the later document, and the two are compared word by word.
3. Where three or more suffixes match (``crowded``), a neighbour may not give the longest match.
   Windows in those regions that step 2 left unresolved are compared with each other, which makes
   the result exact.

A suffix has two neighbours, so the data shuffled to or from a document is bounded by its own length,
however often its passages recur. Words and windows are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from showlens.llm.arrays import find_true_runs
from showlens.llm.suffix_array import block_words, find_neighbour_matches
from showlens.llm.tables import (
    KEY_COLUMNS,
    ROW,
    materialize_step,
    join_texts,
    unpack_row,
    left_join_results,
)
from showlens.llm.tasks import iter_chunks
from showlens.llm.words import split_words, window_hashes
from showlens.operators.groups import salted_join
from showlens.sources.scratch import materialize

MIN_WORDS = 50
# Matches with the same document pair and relative offset share one excerpt per bucket of this size.
EXCERPT_WORDS = 512

_SPANS = "array<struct<start int, end int>>"
_EXCERPT_SCHEMA = (
    "id long, digest long, start int, end int, crowded boolean, at int, words binary"
)
_EXTENDED_SCHEMA = (
    f"id long, digest long, spans {_SPANS}, unsettled array<int>, windows array<long>"
)
_REMOVAL_SCHEMA = f"text binary, spans {_SPANS}, words long"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from ``text``.

    The first occurrence, ordered by doc_id and then by start position, is kept. Whitespace between
    words is ignored when comparing, and a removed word's trailing whitespace is also removed. Adds
    ``removed_words`` and ``removed_spans``, the zero-based [start, end) word ranges removed from the
    original text.

    Every row is returned, even if all of its text is removed. Null, empty and short texts are
    unchanged. Null IDs sort last, and ties on ID are broken by a hash of the text. Rows with the same
    ID and text count as one document and get the same result. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spans = materialize_step(
        documents.sparkSession,
        "repeated-spans",
        lambda: _find_repeated_spans(documents, min_words),
    )
    text = F.col(ROW)["text"]
    affected_text = F.when(F.col("spans").isNotNull(), text.cast("binary"))
    return unpack_row(
        left_join_results(documents, spans).withColumn(
            "cut", _remove_spans(affected_text, F.col("spans"))
        ),
        text=F.coalesce(F.col("cut.text").cast("string"), text),
        removed_words=F.coalesce("cut.words", F.lit(0)),
        removed_spans=F.coalesce("cut.spans", F.array()),
    )


def _find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate spans of each affected document. Spans may overlap."""
    spark = documents.sparkSession
    requests = materialize_step(
        spark,
        "requests",
        lambda: _requests(find_neighbour_matches(documents, min_words), min_words),
    )
    matched = materialize(join_texts(documents, requests), "matched")
    excerpts = _flat_map_documents(
        matched.where(F.size("requests") > 0), _extract_excerpts, _EXCERPT_SCHEMA
    )
    excerpts_by_doc = excerpts.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end", "crowded", "at", "words")).alias(
            "excerpts"
        )
    )
    extended = _flat_map_documents(
        matched.join(excerpts_by_doc, KEY_COLUMNS, "left"),
        lambda document, words: [_extend_matches(document, words, min_words)],
        _EXTENDED_SCHEMA,
    )
    extended = materialize(extended, "extended")
    spans = extended.select(*KEY_COLUMNS, F.inline("spans")).unionByName(
        _resolve_pending_windows(extended, min_words)
    )
    return spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _requests(matches: DataFrame, min_words: int) -> DataFrame:
    """Return each matched document with the word ranges that later documents need from it.

    A range covers every window containing one of its matches, so it may exceed the document bounds.
    """
    position = F.col("earlier.at")
    ranges = matches.groupBy(
        "earlier.id",
        "earlier.digest",
        F.col("later.id").alias("to_id"),
        F.col("later.digest").alias("to_digest"),
        (F.col("later.at") - position).alias("shift"),
        F.floor(position / EXCERPT_WORDS),
    ).agg(
        (F.min(position) - (min_words - block_words(min_words))).alias("start"),
        (F.max(position) + min_words).alias("end"),
        F.bool_or("crowded").alias("crowded"),
    )
    request = F.struct("to_id", "to_digest", "shift", "start", "end", "crowded")
    source_and_target = F.stack(
        F.lit(2), "id", "digest", request, "to_id", "to_digest", F.lit(None)
    )
    doc_requests = ranges.select(source_and_target.alias(*KEY_COLUMNS, "request"))
    return doc_requests.groupBy(*KEY_COLUMNS).agg(
        F.collect_list("request").alias("requests")
    )


def _flat_map_documents(
    documents: DataFrame,
    map_fn: Callable[[dict, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each document's non-text columns and word hashes, and flatten the rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_chunks(batch["text"])):
                words = split_words(chunk["text"])
                output_rows = []
                for index, document in enumerate(
                    chunk.drop_columns("text").to_pylist()
                ):
                    output_rows.extend(map_fn(document, words.of_text(index)))
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return documents.mapInArrow(map_batches, schema)


def _extract_excerpts(document: dict, words: np.ndarray) -> Iterator[dict]:
    """Yield each requested word range, keyed by the later document and aligned to its offsets."""
    for request in document["requests"]:
        shift = request["shift"]
        excerpt_start = max(request["start"], -shift, 0)
        yield {
            "id": request["to_id"],
            "digest": request["to_digest"],
            "start": request["start"] + shift,
            "end": request["end"] + shift,
            "crowded": request["crowded"],
            "at": excerpt_start + shift,
            "words": words[excerpt_start : request["end"]].tobytes(),
        }


def _extend_matches(document: dict, words: np.ndarray, min_words: int) -> dict:
    """Return matches of at least ``min_words`` and the ``crowded`` windows that none of them cover."""

    def build_window_mask(spans: Iterable[tuple[int, int]]) -> np.ndarray:
        mask = np.zeros(len(words) - min_words + 1, bool)
        for start, end in spans:
            mask[max(start, 0) : max(end - min_words + 1, 0)] = True
        return mask

    excerpts = document["excerpts"] or []
    matched_spans = []
    for excerpt in excerpts:
        offset = excerpt["at"]
        excerpt_words = np.frombuffer(excerpt["words"], np.uint64)
        doc_words = words[offset : offset + len(excerpt_words)]
        matched_spans += (
            offset + find_true_runs(doc_words == excerpt_words[: len(doc_words)])
        ).tolist()
    ambiguous_ranges = [
        item for item in excerpts + document["requests"] if item["crowded"]
    ]
    is_ambiguous = build_window_mask(
        (item["start"], item["end"]) for item in ambiguous_ranges
    )
    is_duplicate = build_window_mask(matched_spans)
    pending_starts = np.flatnonzero(is_ambiguous & ~is_duplicate)
    pending_hashes = (
        window_hashes(words, min_words)[pending_starts]
        if len(pending_starts)
        else pending_starts
    )
    return {
        "id": document["id"],
        "digest": document["digest"],
        "spans": [
            (start, end - 1 + min_words)
            for start, end in find_true_runs(is_duplicate).tolist()
        ],
        "unsettled": pending_starts.astype(np.int32),
        "windows": pending_hashes.view(np.int64),
    }


def _resolve_pending_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Return pending windows that duplicate an earlier one. The first occurrence is always pending."""
    pending = extended.select(
        *KEY_COLUMNS, F.inline(F.arrays_zip("unsettled", "windows"))
    )
    windows = pending.toDF(*KEY_COLUMNS, "start", "window")
    duplicate_hashes = (
        windows.groupBy("window").count().where(F.col("count") > 1).select("window")
    )
    occurrences = materialize(
        salted_join(windows, duplicate_hashes, ["window"], "left_semi"), "repeats"
    )
    position = F.struct(*KEY_COLUMNS, "start")
    first_occurrences = occurrences.groupBy("window").agg(
        F.min(position).alias("first")
    )
    duplicates = salted_join(occurrences, first_occurrences, ["window"]).where(
        position > F.col("first")
    )
    return duplicates.select(
        *KEY_COLUMNS, "start", (F.col("start") + min_words).alias("end")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the remaining bytes, merged spans and removed word count, or null for a null text."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REMOVAL_SCHEMA))

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for i in np.flatnonzero(texts.is_valid()).tolist():
            results[i] = _remove_spans_from_text(
                texts[i : i + 1], span_lists[i].as_py()
            )
        return pa.array(results, arrow_type)

    return F.arrow_udf(remove_from_batch, _REMOVAL_SCHEMA).asNondeterministic()(
        text, spans
    )


def _remove_spans_from_text(text: pa.Array, spans: list[dict]) -> dict:
    text_bytes = text[0].as_py()
    word_starts = np.append(split_words(text).starts, len(text_bytes))
    is_removed = np.zeros(len(word_starts) - 1, bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    merged_spans = find_true_runs(is_removed)
    byte_offsets = [0, *word_starts[merged_spans].ravel().tolist(), len(text_bytes)]
    return {
        "text": b"".join(
            text_bytes[start:end]
            for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        ),
        "spans": [tuple(span) for span in merged_spans.tolist()],
        "words": int(is_removed.sum()),
    }
