import random
from collections import Counter

import duckdb
import pytest
import regex

from showlens.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    assess_quality,
    drop_low_quality_documents,
)
from showlens.llm.queries import TEXT_STATISTICS_SQL, read_table, quality_rule_results
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    junk,
    make_edge_case_rows,
    prose,
    collect_records,
    table,
    with_conflicting_columns,
)


def assert_statistics_match_sql(assessed_df, documents_df):
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents_df.toArrow()).sql(
            TEXT_STATISTICS_SQL
        )
        assert_rows_equal(assessed_df.select(*expected.columns), expected.fetchall())


def test_sample_corpus_matches_sql_and_labels(spark, medium_catalog):
    assessed_df = quality_rule_results(spark, medium_catalog)
    assert_statistics_match_sql(
        assessed_df, read_table(spark, medium_catalog, "documents")
    )
    labelled_df = assessed_df.join(
        read_table(spark, medium_catalog, "labels"), "doc_id"
    )
    matches_label = [
        row.kept == row.quality
        for row in labelled_df.filter("NOT base_failed").collect()
    ]
    assert sum(matches_label) >= 0.97 * len(matches_label)


def test_statistics_of_edge_case_and_repetitive_texts_match_sql(spark):
    rng = random.Random(0)
    fragments = ["a", "b#", " ", " ", "\n", "\r"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(60)
    ]
    documents_df = table(
        spark, enumerate([*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, *random_texts])
    )
    assert_statistics_match_sql(assess_quality(documents_df), documents_df)


def test_character_class_counts_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "bc",
        "é",
        "\U0001d44e",
        "\u0301",
        "Z",
        "ホ",
        "7",
        "!",
        "#",
        " ",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(100)]
    texts += ["ab " * 50_000, f"a{' ' * 100_000}!"]
    patterns = {
        "n_capitals": r"\p{Lu}",
        "n_non_letters": r"[^\p{L}\p{M}\s]",
        "n_doubled_signs": "[!#]{2,}",
        "n_letterless_words": r"(?<!\S)[^\p{L}\s]+(?!\S)",
    }
    expected = [
        (doc_id, *(len(regex.findall(pattern, text)) for pattern in patterns.values()))
        for doc_id, text in enumerate(texts)
    ]
    assessed_df = assess_quality(table(spark, enumerate(texts)))
    assert_rows_equal(assessed_df.select("doc_id", *patterns), expected)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.3
            else label if rng.random() < accuracy else -label
        )

    true_labels = rng.choices([GOOD, BAD], [7, 3], k=30_000)
    model = LabelModel.fit(
        Counter(tuple(simulate_vote(y, a) for a in accuracies) for y in true_labels), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for label in (GOOD, BAD):
        assert model.accuracy[label] == pytest.approx(accuracies, abs=0.03)


def test_keeps_documents_with_one_bad_vote_and_rejects_those_with_several(spark):
    texts = [prose(0).upper(), *map(junk, range(40)), *map(prose, range(1, 160))]
    texts.append(f"Said twice.\n{prose(0, 12)}\nSaid twice.")
    results = {
        row["doc_id"]: row
        for row in collect_records(assess_quality(table(spark, enumerate(texts))))
    }
    assert (
        results[0]["votes"].count(BAD) == 1
        and BAD not in results[len(texts) - 1]["votes"]
    )
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == set(
        range(1, 41)
    )


def test_edge_case_rows(spark):
    results = collect_records(
        assess_quality(with_conflicting_columns(table(spark, make_edge_case_rows())))
    )
    assert_columns_preserved(results)
    assert len(results) == len(make_edge_case_rows())
    for row in results:
        assert row["n_words"] == len((row["text"] or "").encode().split())
        assert row["kept"] == (row["n_words"] >= 10) == (not row["base_failed"])


def test_empty_table(spark):
    assert assess_quality(table(spark, [])).count() == 0


def test_filter_matches_assessment_without_shuffle(spark):
    documents_df = with_conflicting_columns(
        table(spark, [*make_edge_case_rows(), (90, junk(0)), (91, junk(1))])
    )
    filtered_df = drop_low_quality_documents(documents_df)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert filtered_df.columns == documents_df.columns
    assert_columns_preserved(collect_records(filtered_df))
    expected = (
        assess_quality(documents_df).filter("kept").select("doc_id", "text").collect()
    )
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(expected)
