import math
from operator import mul

import duckdb
import numpy as np

from showlens.llm import kd_tree
from showlens.llm.kd_tree import GREATEST, NO_SCORE, KdTree
from showlens.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, read_table
from showlens.llm.top_k_search import quantise, top_k_inner_products
from tests.comparison import assert_rows_equal
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, min(-negated_score, GREATEST)


def test_sample_embeddings_match_sql(spark, medium_catalog):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", read_table(spark, medium_catalog, "embeddings").toArrow()
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows_equal(nearest_embeddings(spark, medium_catalog), expected)


def test_sharded_search_with_ties_and_duplicate_vectors_matches_brute_force(
    spark, as_if_large
):
    points = np.random.default_rng(0).integers(-4, 5, (3000, 3))
    points[::3] = 4
    vectors = list(enumerate(points.tolist()))
    result_df = top_k_inner_products(
        table(spark, vectors, SCHEMA), table(spark, vectors[::50], SCHEMA), 5, 300, 25
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, vectors[::50], 5))


def test_bounding_boxes_prune_most_leaves(monkeypatch):
    original_merge, leaf_visits = kd_tree._merge, []
    monkeypatch.setattr(
        kd_tree, "_merge", lambda *args: leaf_visits.append(original_merge(*args))
    )
    points = np.random.default_rng(0).integers(-1000, 1000, (8192, 3))
    scores = np.full((1, 5), NO_SCORE)
    ids = np.full((1, 5), GREATEST)
    KdTree.build(np.arange(8192), points, 16).search(
        np.array([-1]), points[:1], scores, ids
    )
    assert scores[0].tolist() == sorted(points @ points[0], reverse=True)[:5]
    assert len(leaf_visits) < 20


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 - 1, 3]),
        (3, [5]),
        (4, []),
        (5, [2**40, 0, 0]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (3, [4]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    result_df = top_k_inner_products(vectors_df, vectors_df, 9)
    assert_rows_equal(result_df, brute_force_top_k(valid_rows, valid_rows, 9))


def test_only_finite_vectors_are_quantised(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    result_df = table(spark, rows, "embedding array<float>").select(
        quantise("embedding", 256)
    )
    assert [vector for (vector,) in result_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_empty_tables(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1])], SCHEMA)
    assert top_k_inner_products(empty_df, single_row_df, 5).count() == 0
    assert top_k_inner_products(single_row_df, empty_df, 5).count() == 0
