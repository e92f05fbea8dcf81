"""Supervised quality scoring with gradient-boosted trees over document-level text features.

Features are computed on the executors. The trees are trained on a bounded sample of labelled
documents, and scoring is a single pass over the corpus with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.llm.arrays import element_row_indices, pack_lists, row_sums
from showlens.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from showlens.llm.characters import OTHER, class_table, code_points
from showlens.llm.tables import collect_sample, uniform_hash, sanitize_text
from showlens.llm.tasks import map_chunks
from showlens.llm.words import Words, split_words, window_hashes
from showlens.operators.groups import semi_join

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3

# Characters that are counted separately from their Unicode class.
_CHARACTER_GROUPS = ("\n", ".", ",;:", "!?", "#*$%&|<>")
_CHARACTER_KINDS = OTHER + 1 + len(_CHARACTER_GROUPS)
_REPEAT_WINDOWS = (1, 2, 5)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train boosted trees on ``labels`` (doc_id, and quality of 0 or 1), using text features only.

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their ID.
    Null labels and labels with a null or unknown ID are ignored, and multiple labels for one
    document are averaged. With no training data, the model scores every text 0.5.
    """
    valid_labels = semi_join(
        labels.select("doc_id", "quality").dropna(), "doc_id", documents, "doc_id"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    fraction = max_training_rows / max(targets.count(), 1)
    sampled = targets.withColumn("draw", uniform_hash("doc_id")).filter(
        F.col("draw") < fraction
    )
    training_labels = F.broadcast(sampled.orderBy("draw").limit(max_training_rows))

    char_classes = _character_class_table()

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = document_statistics(char_classes, texts)
        return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    features = map_chunks(sanitize_text(), extract_features, "array<float>").alias(
        "statistics"
    )
    examples = documents.select("doc_id", "text").join(training_labels, "doc_id")
    sample = collect_sample(
        examples.select("draw", "label", features), max_training_rows
    )
    n_features = document_statistics(char_classes, pa.array([""])).shape[1]
    matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return fit_trees(matrix, sample["label"].to_numpy(), settings)


def score_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``min_score``, else 0).

    The score depends only on the text, so null IDs and duplicate rows are scored normally. Null
    text is treated as empty. An empty input returns an empty result.
    """
    extract_features = partial(document_statistics, _character_class_table())

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    scored = documents.withColumn(
        "score", map_chunks(sanitize_text(), score_texts, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def document_statistics(kinds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return features per text: word count, character and word-length ratios, and repetition."""
    codepoints, offsets = code_points(texts)
    bins = element_row_indices(offsets) * _CHARACTER_KINDS + kinds[codepoints]
    char_counts = np.bincount(bins, minlength=len(texts) * _CHARACTER_KINDS).reshape(
        len(texts), -1
    )

    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    bigram_starts, bigram_offsets = words.windows(2)
    word_totals = [
        row_sums(words.sizes, words.bounds),
        row_sums(words.sizes == 1, words.bounds),
        row_sums(words.sizes <= 3, words.bounds),
        row_sums(words.sizes >= 15, words.bounds),
        row_sums(
            words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
            bigram_offsets,
        ),
        *(_count_repeated_windows(words, size) for size in _REPEAT_WINDOWS),
    ]
    features = [
        word_counts,
        char_counts / np.maximum(np.diff(offsets), 1)[:, None],
        *(total / np.maximum(word_counts, 1) for total in word_totals),
    ]
    return np.column_stack(features).astype(np.float32)


def _count_repeated_windows(words: Words, size: int) -> np.ndarray:
    """Count the word windows in each text that duplicate an earlier window."""
    starts, offsets = words.windows(size)
    hashes = window_hashes(words.hashes, size)[starts]
    # Pack the row index into the high bits so a single sort orders the windows of every text.
    keys = np.sort(element_row_indices(offsets, np.uint64) << 48 | hashes >> 16)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = keys[1:] == keys[:-1]
    return row_sums(is_duplicate, offsets)


def _character_class_table() -> np.ndarray:
    char_classes = class_table().copy()
    for class_id, group in enumerate(_CHARACTER_GROUPS, OTHER + 1):
        char_classes[list(map(ord, group))] = class_id
    return char_classes
