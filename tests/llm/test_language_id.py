import random
import zlib

import numpy as np
import pytest

from showlens.llm.language_id import (
    FtrlSettings,
    fit_temperature,
    identify_languages,
    train_language_model,
)
from showlens.llm.queries import predicted_languages, read_table
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba de fi go hu", "bb": "sch ung ei de keit", "cc": "жи ло ну да"}


def make_sentence(language, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(12)
    )


def corpus(spark):
    """Build a training corpus with one rare language and three unusable rows."""
    languages = ["aa"] * 300 + ["bb"] * 300 + ["cc"] * 5
    rows = [
        (i, make_sentence(language, i), language)
        for i, language in enumerate(languages)
    ]
    return table(
        spark, [*rows, (None, None, "xx"), (1, "123", "yy"), (2, "text", None)], SCHEMA
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_catalog):
    labels = dict(
        read_table(spark, medium_catalog, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = collect_records(predicted_languages(spark, medium_catalog))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in predictions
    )
    held_out_rows = [row for row in predictions if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows]
    )
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_small_sample_keeps_rare_languages_and_edge_case_rows_get_predictions(spark):
    model = train_language_model(
        with_conflicting_columns(corpus(spark)), max_training_rows=90
    )
    assert model.languages == list(SYLLABLES)
    unseen = {make_sentence(language, 1000).upper(): language for language in SYLLABLES}
    rows = [*make_edge_case_rows(), (1, "12 + 3"), *enumerate(unseen)]
    predictions = collect_records(
        identify_languages(with_conflicting_columns(table(spark, rows)), model)
    )
    assert_columns_preserved(predictions)
    assert len(predictions) == len(rows)
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
            assert row["lang_pred"] == unseen.get(row["text"], row["lang_pred"])


def test_higher_l1_penalty_produces_sparser_weights(spark):
    low_l1_model, high_l1_model = (
        train_language_model(corpus(spark), settings=FtrlSettings(l1_penalty=penalty))
        for penalty in (0.0, 1.0)
    )
    assert (
        0
        < np.count_nonzero(high_l1_model.weights)
        < np.count_nonzero(low_l1_model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_empty_table(spark):
    model = train_language_model(table(spark, [], SCHEMA))
    assert collect_records(identify_languages(table(spark, []), model)) == []
    assert (
        identify_languages(table(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
