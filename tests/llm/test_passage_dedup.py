import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from showlens.llm.passage_dedup import remove_repeated_passages
from showlens.llm.queries import deduplicated_passages, read_table
from showlens.llm.suffix_array import sample_suffixes
from showlens.llm.words import split_words
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
    make_words,
)

WORD_AND_SPACE = re.compile(r"(\S+)\s*", re.ASCII)


def brute_force_deduplicate(rows, min_words):
    """Remove previously seen n-grams, returning each document's text and removed word count."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        matches = list(WORD_AND_SPACE.finditer(text))
        tokens, removed_positions = [match[1] for match in matches], set()
        for start in range(len(matches) - min_words + 1):
            ngram = " ".join(tokens[start : start + min_words])
            if ngram in seen:
                removed_positions.update(range(start, start + min_words))
            seen.add(ngram)
        remaining_text = "".join(
            match[0] for i, match in enumerate(matches) if i not in removed_positions
        )
        results[doc_id] = (
            text[: matches[0].start()] + remaining_text if matches else text,
            len(removed_positions),
        )
    return results


def collect_results_by_doc_id(result_df):
    return {
        row["doc_id"]: (row["text"], row["removed_words"])
        for row in collect_records(result_df)
    }


@given(st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=30), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    actual = split_words(pa.array(texts, pa.string()))
    assert [len(actual.of_text(i)) for i in range(len(texts))] == list(
        map(len, expected)
    )
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes)))
    )


def test_sample_corpus_matches_brute_force(spark, medium_catalog):
    rows = (
        read_table(spark, medium_catalog, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_results_by_doc_id(
        deduplicated_passages(spark, medium_catalog)
    ) == brute_force_deduplicate(rows, 50)


def test_frequent_suffixes_across_tasks_and_batches_match_brute_force(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(80)]
    rows = list(enumerate([*texts, "z " * 700, "p q " * 40]))
    assert collect_results_by_doc_id(
        remove_repeated_passages(table(spark, rows), 7)
    ) == brute_force_deduplicate(rows, 7)


def test_edge_case_rows_and_minimum_passage_length(spark):
    passage = " ".join(make_words(100, 50))
    short_passage = " ".join(make_words(101, 49))
    passage_rows = [
        (200 + i, f"a{i} {passage} b{i} {short_passage} c{i}") for i in range(3)
    ]
    rows = [
        *make_edge_case_rows(),
        *passage_rows,
        passage_rows[2],
        (None, passage.replace(" ", "\n")),
    ]
    results = collect_records(
        remove_repeated_passages(with_conflicting_columns(table(spark, rows)))
    )

    assert_columns_preserved(results)
    deduplicated = [
        (201, f"a1 b1 {short_passage} c1"),
        *[(202, f"a2 b2 {short_passage} c2")] * 2,
        (None, ""),
    ]
    expected = [*make_edge_case_rows(), passage_rows[0], *deduplicated]
    assert sorted(map(repr, expected)) == sorted(
        repr((r["doc_id"], r["text"])) for r in results
    )
    spans = {row["doc_id"]: row["removed_spans"] for row in results}
    assert spans[200] == [] and spans[201] == [{"start": 1, "end": 51}]


def test_samples_small_fraction_of_suffixes(spark):
    assert (
        sample_suffixes(
            table(spark, [(1, " ".join(make_words(0, 20_000)))]), 50
        ).count()
        < 2000
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
