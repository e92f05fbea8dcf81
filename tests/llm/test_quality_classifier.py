import zlib

import numpy as np
import pytest

from showlens.llm import quality_classifier
from showlens.llm.boosting import BoostingSettings, fit_trees
from showlens.llm.quality_classifier import score_quality, train_quality_model
from showlens.llm.queries import quality_scores, read_table
from tests.llm.corpora import (
    assert_columns_preserved,
    junk,
    make_edge_case_rows,
    prose,
    collect_records,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
CORPUS = [(i, prose(i) if i % 3 else junk(i)) for i in range(150)]
TRUE_LABELS = [(i, int(i % 3 > 0)) for i in range(150)]


def test_trees_learn_feature_interaction_and_match_row_wise_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.2) ^ (rows[:, 1] > -0.3)
    model = fit_trees(rows[:2000], labels[:2000], BoostingSettings())
    probabilities = model.probabilities(rows[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.96

    for row, probability in zip(rows[2000:2020], probabilities):
        margin = model.base_margin
        trees = zip(model.features, model.thresholds, model.leaf_values)
        for features, thresholds, leaves in trees:
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_on_sample_corpus(spark, medium_catalog):
    labels = dict(
        read_table(spark, medium_catalog, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    predictions = collect_records(quality_scores(spark, medium_catalog))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in predictions
    )
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in predictions)
    held_out_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, label in TRUE_LABELS
    ]
    scores = []
    for name, labels in (("true", TRUE_LABELS), ("flipped", flipped_labels)):
        table(spark, CORPUS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        scores.append(sorted(quality_scores(spark, f"{tmp_path}/{name}").collect()))
    assert scores[0] == scores[1]


def test_training_sample_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_trees", lambda rows, *_: len(rows))
    assert (
        20
        < train_quality_model(
            table(spark, CORPUS), table(spark, TRUE_LABELS, LABELS_SCHEMA), 40
        )
        <= 40
    )


def test_edge_case_rows_and_labels(spark):
    labels_df = table(
        spark, [*TRUE_LABELS, (1, 0), (None, 1), (2, None), (999, 0)], LABELS_SCHEMA
    )
    model = train_quality_model(
        with_conflicting_columns(table(spark, [*CORPUS, (3, None)])), labels_df
    )
    predictions = collect_records(
        score_quality(
            with_conflicting_columns(table(spark, make_edge_case_rows())), model
        )
    )
    assert_columns_preserved(predictions)
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    scores = {row["text"]: row["score"] for row in predictions}
    assert scores[None] == scores[""] and scores[prose(4)] > 0.8


def test_empty_table(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_records(score_quality(table(spark, []), model)) == []
    assert score_quality(table(spark, [(1, "text")]), model).first().score == 0.5
