"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 penalty keeps them
sparse. Each task trains on one shard of the sample, and because the optimiser state consists only
of gradient sums, Spark merges the states by adding them. A holdout set is used to calibrate the
softmax temperature (Guo et al., 2017). Prediction is a single pass with no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.llm.arrays import (
    lengths_to_bounds,
    element_row_indices,
    pack_lists,
    pack_struct,
    concat_ranges,
    row_sums,
)
from showlens.llm.characters import CAPITAL, LETTER, MARK, class_table, code_points
from showlens.llm.tables import (
    pack_row,
    collect_sample,
    uniform_hash,
    unpack_row,
    sanitize_text,
)
from showlens.llm.tasks import iter_chunks, map_chunks
from showlens.operators.groups import top_n_per_group
from showlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 6000
ROWS_PER_LEARNER = 1000
MAX_LANGUAGES = 250
MAX_NGRAM = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
# Fraction of a language's sample held out for temperature calibration, if it has enough rows.
CALIBRATION_SHARE = 0.2
MIN_ROWS_TO_CALIBRATE = 20
# Counting n-grams uses 100x the memory of the input text, so keep chunks small.
CHUNK_BYTES = 128 * 1024


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 2.0
    beta: float = 0.05
    l1_penalty: float = 0.01
    l2_penalty: float = 0.01
    batch_rows: int = 16
    epochs: int = 2
    # Small samples are trained for extra epochs to reach this many updates.
    min_updates: int = 100

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the optimal elastic-net weights from the gradient and squared-gradient sums."""
        thresholded = np.maximum(np.abs(grad_sums) - self.l1_penalty, 0)
        inv_learning_rate = (self.beta + np.sqrt(grad_sq_sums)) / self.alpha
        return -np.sign(grad_sums) * thresholded / (inv_learning_rate + self.l2_penalty)


class SparseRows(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_bounds(sizes)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each vector with each row of ``weights``."""
        products = (row.take(self.features) * self.values for row in weights)
        return np.column_stack([row_sums(product, self.bounds) for product in products])


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose size is bounded by ``NUM_FEATURES`` and ``MAX_LANGUAGES`` for any corpus."""

    languages: list[str]
    idf: np.ndarray
    # One row per language. Features with a nonzero weight get a column; the rest map to column 0.
    weights: np.ndarray
    column_of: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseRows) -> np.ndarray:
        reindexed = vectors._replace(features=self.column_of.take(vectors.features))
        return reindexed.times(self.weights) / self.temperature


def train_language_model(
    documents: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null lang or no letters.

    The weights are fitted on at most ``max_training_rows`` documents, sampled by a hash of ID and
    text with an equal quota per language. Duplicate rows are sampled at most once. Empty input
    returns a model with no languages.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = documents.filter(is_valid).select(
        "lang",
        uniform_hash("doc_id", "text").alias("draw"),
        sanitize_text().alias("text"),
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel([], np.empty(0), np.empty((0, 1)), np.empty(0, np.int32))

    languages = sorted(lang_counts)
    word_char_mask = _word_character_mask()
    idf = _compute_idf(
        labelled.select("text"), sum(lang_counts.values()), word_char_mask
    )

    def vectorize(texts: pa.Array) -> SparseRows:
        return tf_idf(ngram_counts(texts, word_char_mask), idf)

    sample = materialize(
        _sample_training_rows(labelled, lang_counts, max_training_rows),
        "language-sample",
    )
    fitted_params = _fit_weights(
        sample.filter("NOT aside"), vectorize, len(languages), settings
    )
    model = LanguageModel(languages, idf, *fitted_params)

    def compute_logits(texts: pa.Array) -> pa.Array:
        logits = model.logits(vectorize(texts))
        return pack_lists(logits.ravel(), np.arange(len(texts) + 1) * len(languages))

    logits = map_chunks(
        F.col("text"), compute_logits, "array<double>", CHUNK_BYTES
    ).alias("logits")
    holdout = collect_sample(
        sample.filter("aside").select("draw", "label", logits), max_training_rows
    )
    holdout_logits = (
        holdout["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(languages))
    )
    return replace(
        model, temperature=fit_temperature(holdout_logits, holdout["label"].to_numpy())
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties are broken by language sort order. Null IDs and duplicate rows get
    no special handling, and empty input returns an empty result.
    """
    word_char_mask = _word_character_mask()
    letter_mask = np.isin(class_table(), (LETTER, CAPITAL))
    class_names = [UNDETERMINED, *model.languages]

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(class_names)))
        if model.languages:
            chars, bounds = code_points(texts)
            has_letter = row_sums(letter_mask.take(chars), bounds) > 0
            vectors = tf_idf(ngram_counts(texts, word_char_mask), model.idf)
            scores[has_letter, 1:] = _softmax(model.logits(vectors))[has_letter]
        predicted_langs = pa.array(class_names).take(scores.argmax(axis=1))
        return pack_struct(language=predicted_langs, score=scores.max(axis=1))

    prediction = map_chunks(
        sanitize_text(), predict, "language string, score double", CHUNK_BYTES
    )
    predictions_df = documents.select(pack_row(), prediction.alias("found"))
    return unpack_row(
        predictions_df, lang_pred=F.col("found.language"), score=F.col("found.score")
    )


def ngram_counts(texts: pa.Array, word_char_mask: np.ndarray) -> SparseRows:
    """Count hashed n-grams in a chunk of texts, lowercased with a single space between words."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    chars, bounds = code_points(pc.binary_join_element_wise("", lowercased, "", " "))
    is_word_char = word_char_mask.take(chars)
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[bounds[:-1]] = True
    chars = np.where(is_word_char, chars, ord(" "))[keep_mask]
    # Pack the text index above the feature bits so a single sort counts n-grams for all texts.
    text_bits = element_row_indices(bounds, np.uint32)[keep_mask] << FEATURE_BITS
    hashes, keys = np.zeros(len(chars), np.uint32), []
    for offset in range(min(MAX_NGRAM, len(chars))):
        num_ngrams = len(chars) - offset
        hashes = (
            hashes[:num_ngrams] ^ (hashes[:num_ngrams] >> 15) ^ chars[offset:]
        ) * 0x9E3779B1
        in_same_text = text_bits[:num_ngrams] == text_bits[offset:]
        keys.append(
            (text_bits[:num_ngrams] | hashes >> (32 - FEATURE_BITS))[in_same_text]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    starts = unique_keys.searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return SparseRows(
        (unique_keys & (NUM_FEATURES - 1)).astype(np.intp),
        counts.astype(np.float32),
        starts,
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequency."""
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(row_sums(values * values, counts.bounds)).astype(np.float32)
    values /= np.repeat(np.where(norms > 0, norms, 1), np.diff(counts.bounds))
    return counts._replace(values=values)


def fit_ftrl(
    vectors: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    settings: FtrlSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax weights of ``shape`` (classes, features) and return the two FTRL accumulators."""
    grad_sums = np.zeros(shape, np.float32)
    grad_sq_sums = np.zeros(shape, np.float32)
    rng = np.random.default_rng(0)
    num_batches = max(len(labels) // settings.batch_rows, 1)
    for _ in range(max(settings.epochs, settings.min_updates // num_batches)):
        for rows in np.array_split(rng.permutation(len(labels)), num_batches):
            batch = vectors.take(rows)
            feature_ids, columns = np.unique(batch.features, return_inverse=True)
            weights = settings.weights(
                grad_sums[:, feature_ids], grad_sq_sums[:, feature_ids]
            )
            errors = _softmax(batch._replace(features=columns).times(weights))
            errors[np.arange(len(rows)), labels[rows]] -= 1
            grad_terms = errors.T[:, element_row_indices(batch.bounds)] * batch.values
            gradient = np.array(
                [np.bincount(columns, row, len(feature_ids)) for row in grad_terms]
            )
            prev_grad_norms = np.sqrt(grad_sq_sums[:, feature_ids])
            grad_sq_sums[:, feature_ids] += gradient**2
            sigma = (
                np.sqrt(grad_sq_sums[:, feature_ids]) - prev_grad_norms
            ) / settings.alpha
            grad_sums[:, feature_ids] += gradient - sigma * weights
    return grad_sums, grad_sq_sums


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    As in Platt scaling, the targets are smoothed to allow for one unseen misclassification.
    Perfectly classified rows would otherwise drive the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_rows + 2) / (num_classes - 1))
    targets[np.arange(num_rows), labels] = (num_rows + 1) / (num_rows + 2)

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _compute_idf(
    texts: DataFrame, num_docs: int, word_char_mask: np.ndarray
) -> np.ndarray:
    """Compute IDF. Each task pre-aggregates its counts and emits at most one row per feature."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for rows in iter_chunks(batch["text"], CHUNK_BYTES):
                np.add.at(
                    counts,
                    ngram_counts(batch["text"][rows], word_char_mask).features,
                    1,
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_doc_freqs, "feature long, texts long")
    doc_freqs = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    idf = np.zeros(NUM_FEATURES, np.float32)
    idf[doc_freqs["feature"].to_numpy()] = 1 + np.log(
        (1 + num_docs) / (1 + doc_freqs["texts"].to_numpy())
    )
    return idf


def _sample_training_rows(
    labelled: DataFrame, lang_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Return a stratified sample with text, label, draw, ``learner`` (shard) and ``aside`` (holdout)."""
    languages = sorted(lang_counts)
    quota = max_rows / len(lang_counts)
    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    lang_count = F.lit([float(lang_counts[language]) for language in languages])[
        F.col("label")
    ]
    num_shards = math.ceil(
        sum(min(count, quota) for count in lang_counts.values()) / ROWS_PER_LEARNER
    )
    sampled = (
        labelled.withColumn("label", label)
        .withColumn("draw", F.col("draw") * F.greatest(lang_count / quota, F.lit(1)))
        .filter(F.col("draw") < 1)
        .withColumn("learner", F.pmod(F.xxhash64("draw"), num_shards))
        .withColumn(
            "aside",
            (F.col("draw") < CALIBRATION_SHARE) & (lang_count >= MIN_ROWS_TO_CALIBRATE),
        )
        .dropDuplicates(["draw", "label"])
    )
    return top_n_per_group(
        sampled, ["learner"], ["draw", "label"], max_rows // num_shards
    )


def _fit_weights(
    sample: DataFrame,
    vectorize: Callable[[pa.Array], SparseRows],
    num_classes: int,
    settings: FtrlSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model's ``weights`` and ``column_of``, collecting at most one row per weight."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        features, values, bounds = zip(
            *(vectorize(texts[rows]) for rows in iter_chunks(texts, CHUNK_BYTES))
        )
        sizes = np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
        feature_ids, columns = np.unique(np.concatenate(features), return_inverse=True)
        vectors = SparseRows(columns, np.concatenate(values), lengths_to_bounds(sizes))
        labels = shard["label"].to_numpy()
        shape = (num_classes, len(feature_ids))
        grad_sums, grad_sq_sums = fit_ftrl(vectors, labels, shape, settings)
        nonzero_indices = np.nonzero(grad_sums)
        state = {
            "pull": grad_sums[nonzero_indices],
            "root": np.sqrt(grad_sq_sums[nonzero_indices]),
        }
        return pa.table(
            {
                "label": nonzero_indices[0],
                "feature": feature_ids[nonzero_indices[1]],
                **state,
            }
        )

    shard_states = sample.groupBy("learner").applyInArrow(
        train_shard, "label long, feature long, pull float, root float"
    )
    # Each shard's regulariser scales with the square root of its squared-gradient sum, so add roots.
    merged_state = shard_states.groupBy("label", "feature").agg(
        F.sum("pull").alias("pull"), F.pow(F.sum("root"), 2).alias("squares")
    )
    nonzero = merged_state.filter(F.abs("pull") > settings.l1_penalty).toArrow()
    labels, features, grad_sums, grad_sq_sums = (
        column.to_numpy() for column in nonzero.columns
    )
    active_features, columns = np.unique(features, return_inverse=True)
    weights = np.zeros((num_classes, len(active_features) + 1), np.float32)
    weights[labels, columns + 1] = settings.weights(grad_sums, grad_sq_sums)
    feature_to_column = np.zeros(NUM_FEATURES, np.int32)
    feature_to_column[active_features] = np.arange(1, len(active_features) + 1)
    return weights, feature_to_column


def _word_character_mask() -> np.ndarray:
    return np.isin(class_table(), (LETTER, CAPITAL, MARK))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
