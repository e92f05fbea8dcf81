import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showlens.llm import jaccard_join as joining
from showlens.llm.cores import NO_CORE, assign_cores, find_centres
from showlens.llm.jaccard_join import drop_near_duplicates, jaccard_join
from showlens.llm.lsh_forest import LshForest
from showlens.llm.queries import near_duplicate_classes, read_table
from showlens.llm.words import split_words
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
    make_words,
)


def brute_force_clusters(rows):
    """Return each document's cluster ID and match count by comparing all pairs."""
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = text.encode().split()
        shingle_sets[doc_id] = {
            b" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    match_counts = dict.fromkeys(shingle_sets, 0)
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if 5 * overlap >= 4 * (len(left_set) + len(right_set) - overlap):
            match_counts[left_id] += 1
            match_counts[right_id] += 1
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (min(clusters[doc_id]), match_counts[doc_id]) for doc_id in shingle_sets
    }


def collect_results_by_doc_id(result_df):
    return {
        row["doc_id"]: (row["class_id"], row["n_links"])
        for row in collect_records(result_df)
    }


def mutate_tokens(tokens, rng, num_edits):
    positions = set(rng.sample(range(len(tokens)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in positions else token
        for i, token in enumerate(tokens)
    )


def test_sample_corpus_matches_brute_force(spark, small_catalog):
    rows = (
        read_table(spark, small_catalog, "documents").select("doc_id", "text").collect()
    )
    assert collect_results_by_doc_id(
        near_duplicate_classes(spark, small_catalog)
    ) == brute_force_clusters(rows)


def test_large_clusters_and_chains_split_into_blocks_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(0)
    base_tokens = make_words(1, 120)
    chain_tokens = make_words(2, 400)
    texts = [mutate_tokens(base_tokens, rng, rng.randint(0, 3)) for _ in range(150)]
    texts += [" ".join(chain_tokens[i : i + 100]) for i in range(0, 300, 8)]
    # Sharing 40 of 50 shingles is exactly at the threshold; 39 of 50 is just below it.
    texts += [
        " ".join(make_words(seed, 54)[:size])
        for seed in (3, 4)
        for size in (47 - seed, 54)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_results_by_doc_id(
        jaccard_join(table(spark, rows), block_words=10_000)
    ) == brute_force_clusters(rows)


@pytest.fixture
def pair_counts(monkeypatch):
    """Record the number of block pairs passed to each `_search_tiles` call."""
    original_search = joining._search_tiles
    counts = []

    def search_spy(blocks, pairs, settings):
        counts.append(pairs.count())
        return original_search(blocks, pairs, settings)

    monkeypatch.setattr(joining, "_search_tiles", search_spy)
    return counts


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, pair_counts
):
    rng = random.Random(0)
    base_tokens = make_words(1, 120)
    texts = [mutate_tokens(base_tokens, rng, 1) for _ in range(600)]
    # Each of these matches few or none of the documents in the large cluster.
    texts += [
        mutate_tokens(text.split(), rng, 2 + i % 2) for i, text in enumerate(texts[:10])
    ]
    rows = list(enumerate(texts))
    deduplicated = collect_records(
        drop_near_duplicates(table(spark, rows), block_words=10_000)
    )
    assert {row["doc_id"] for row in deduplicated} == {
        cluster_id for cluster_id, _ in brute_force_clusters(rows).values()
    }
    # Comparing all 38 blocks would take 703 pairs.
    assert sum(pair_counts) < 200


def test_counts_matches_in_large_clusters_without_comparing_all_block_pairs(
    spark, pair_counts
):
    rng = random.Random(0)
    base_tokens = make_words(1, 120)
    # Two templates that are too different to match, but similar enough to share LSH subtrees.
    texts = [mutate_tokens(base_tokens, rng, 1) for _ in range(600)]
    texts += [
        mutate_tokens(base_tokens[:100] + make_words(2, 20), rng, 1) for _ in range(30)
    ]
    texts += [
        mutate_tokens(text.split(), rng, 2 + i % 2) for i, text in enumerate(texts[:10])
    ]
    rows = list(enumerate([*texts, *texts[:20]]))
    assert collect_results_by_doc_id(
        jaccard_join(table(spark, rows), block_words=10_000)
    ) == brute_force_clusters(rows)
    # Comparing all 40 blocks would take 780 pairs.
    assert sum(pair_counts) < 200


def test_prunes_pairs_that_only_share_a_common_passage(spark, pair_counts):
    rng, passage = random.Random(0), make_words(0, 80)
    texts = [" ".join(passage + make_words(seed, 30)) for seed in range(1, 600)]
    texts += [
        mutate_tokens(text.split(), rng, 1 + i % 3) for i, text in enumerate(texts[:60])
    ]
    # These have so few unique words that some match on the shared passage alone.
    texts += [" ".join(passage + make_words(1000 + size, size)) for size in range(22)]
    rows = list(enumerate(texts))
    assert collect_results_by_doc_id(
        jaccard_join(table(spark, rows), block_words=10_000)
    ) == brute_force_clusters(rows)
    # Comparing all 42 blocks would take 861 pairs.
    assert sum(pair_counts) < 50


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=8), min_size=1),
    st.sampled_from([0.5, 0.8]),
)
def test_all_pairs_within_a_core_meet_similarity_threshold(omitted_words, threshold):
    vocabularies = [set(range(30)) - missing for missing in omitted_words]
    texts = pa.array(" ".join(map(str, vocabulary)) for vocabulary in vocabularies)
    shingle_sets = LshForest(shingle_words=1).shingle_sets(split_words(texts))
    cores = assign_cores(shingle_sets, find_centres(shingle_sets, threshold), threshold)
    for (left_core, left_set), (right_core, right_set) in combinations(
        zip(cores, vocabularies), 2
    ):
        if left_core == right_core != NO_CORE:
            assert len(left_set & right_set) / len(left_set | right_set) >= threshold


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (80, "two words"),
        (81, "two\nwords "),
        (82, ""),
        (None, "word"),
    ]
    results = collect_records(
        jaccard_join(with_conflicting_columns(table(spark, rows)))
    )
    assert len(results) == len(rows)
    matched = [
        (r["doc_id"], r["class_id"], r["copy_of"], r["kept"])
        for r in results
        if r["n_links"]
    ]
    assert sorted(matched, key=repr) == [
        (0, 0, 0, True),
        *[(70, 70, 70, True)] * 2,
        (80, 80, 80, True),
        (81, 80, 80, False),
        (None, 0, 0, False),
    ]
    unmatched = [row for row in results if not row["n_links"]]
    assert all(
        r["kept"] and r["class_id"] == r["doc_id"] and r["class_size"] == 1
        for r in unmatched
    )


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(make_words(1, 200))
    rows = [(3, text), (3, text), (5, f"{text} more"), (None, text), (9, "alone")]
    deduplicated = collect_records(
        drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    )
    assert_columns_preserved(deduplicated)
    assert sorted(row["doc_id"] for row in deduplicated) == [3, 9]


def test_prefix_length_decreases_as_target_recall_increases():
    assert [
        LshForest(target_recall=r).shortest_prefix() for r in (0.9, 0.999, 0.9999)
    ] == [8, 5, 4]
    with pytest.raises(ValueError, match="recall"):
        LshForest(trees=2).shortest_prefix()


def test_empty_table(spark):
    assert jaccard_join(table(spark, [])).count() == 0
