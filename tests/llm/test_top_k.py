import math

import numpy as np
import pyarrow as pa

from aidlens.llm import queries, top_k
from aidlens.llm.top_k import InnerProductSearch
from tests.llm.support import documents, read_stored_rows
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k=5):
    for query_id, query in query_rows:
        products = [
            (sum(a * b for a, b in zip(query, vector)), id)
            for id, vector in candidate_rows
            if id != query_id
        ]
        top_matches = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), id) for product, id in products
        )[:k]
        yield from (
            (query_id, rank, id, -neg_score)
            for rank, (neg_score, id) in enumerate(top_matches, 1)
        )


def expected_top_k(embeddings):
    rows = [
        (id, [math.floor(256 * x) for x in vector])
        for id, vector in embeddings
        if None not in (id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows)


def test_query_matches_brute_force(spark, medium_dir):
    expected = expected_top_k(
        read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows(queries.top_inner_products(spark, medium_dir), expected)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 2.0, 3.0]),
        (-50, []),
        (2, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (50, None),
        (100, [math.nan, 1.0]),
        (3, [math.inf, 0.0]),
        (4, [-math.inf]),
        (5, [None, 1.0]),
    ]
    documents(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows(queries.top_inner_products(spark, str(tmp_path)), expected_top_k(rows))


def test_multiple_blocks_with_ties_and_duplicates_match_brute_force(
    spark, no_broadcasts
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-3, 4, (600, 6)) * rng.choice([0, 1, 1, 5, 40], (600, 1))
    ).tolist() + [[90] * 6] * 300
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += rows[:20]
    search = InnerProductSearch(k=4, queries_per_block=25, candidates_per_block=200)
    result_df = search.search(
        documents(spark, rows[::10], VECTORS_SCHEMA),
        documents(spark, rows, VECTORS_SCHEMA),
    )
    assert_rows(result_df, brute_force_top_k(rows[::10], rows, k=4))


def test_large_scores_are_exact_or_saturate_with_blocks_smaller_than_k(spark):
    rows = list(
        enumerate(
            [
                [2**62, 1],
                [2**62, 2],
                [-(2**62), 0],
                [1, 2**40],
                [1, 2**40 + 1],
                [-(2**63), -5],
                [0, 1],
            ]
        )
    )
    df = documents(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        InnerProductSearch(candidates_per_block=3).search(df, df),
        brute_force_top_k(rows, rows),
    )


def test_most_pairs_are_pruned_before_exact_scoring(monkeypatch):
    vectors = (
        np.random.default_rng(1).normal(size=(5000, 16)) * 1000 / np.arange(1, 17)
    ).astype(int)
    table = pa.table(
        {
            "vec_id": range(5000),
            "vector": vectors.tolist(),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    rotation = np.linalg.svd(vectors.T @ vectors)[0]
    exact_scores = top_k._exact_scores
    pair_counts = []
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or exact_scores(*args),
    )
    sorted_by_norm = table.sort_by([("length", "descending")])
    query_vectors, candidates = (
        top_k._rotate_vectors(block, rotation, 4)
        for block in (table[:50], sorted_by_norm)
    )
    top_k._find_top_k(5, query_vectors, np.full(50, -(2**63)), candidates)
    assert sum(pair_counts) < 0.1 * 50 * 5000


def test_empty_input_returns_no_results(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        InnerProductSearch().search(single_row_df, empty_df).collect()
        == InnerProductSearch().search(empty_df, single_row_df).collect()
        == []
    )
