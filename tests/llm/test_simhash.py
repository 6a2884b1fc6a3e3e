import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from aidlens.llm import queries
from aidlens.llm.components import connected_components
from aidlens.llm.simhash import SimHash, shard_masks
from aidlens.sources.inputs import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    check_and_select_retained,
    generate_text,
    smallest_reachable,
    split_on_whitespace,
    read_stored_rows,
)
from tests.support import assert_rows, rows_of


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_hamming_radius(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_simhash_dedup(rows):
    doc_fingerprints = [(id, fingerprint(text)) for id, text in rows]
    distinct = {fp for _, fp in doc_fingerprints}
    roots = smallest_reachable(distinct, pairs_within_hamming_radius(distinct))
    members = [(roots[fp], id) for id, fp in doc_fingerprints if id is not None]
    return [
        (
            id,
            fp,
            min(
                (member for root, member in members if root == roots[fp]), default=None
            ),
        )
        for id, fp in doc_fingerprints
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_simhash_dedup(
        read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert len({group for *_, group in expected}) < len({fp for _, fp, _ in expected})
    assert_rows(
        queries.simhash_groups(spark, medium_dir),
        [(id, f"{fp:016x}", group) for id, fp, group in expected],
    )


def test_edge_cases_and_skewed_group_match_brute_force(spark, no_broadcasts):
    base = generate_text("base", 600)
    rows = (
        EDGE_CASE_ROWS
        + [(id, base) for id in range(200)]
        + [(200 + id, f"{base} x{id} y{id}") for id in range(100)]
    )
    actual = rows_of(SimHash().groups(documents(spark, rows)))
    assert sorted(
        ((id, fp % 2**64, group) for id, fp, group in actual), key=str
    ) == sorted(brute_force_simhash_dedup(rows), key=str)


@pytest.mark.parametrize("shard_size", [10, 10**6])
def test_tiling_and_sharding_preserve_connected_components(spark, shard_size):
    rng = random.Random(1)
    fingerprints = {0, 15, 31 << 8, -1, -16}
    for _ in range(60):
        current = rng.getrandbits(64)
        for _ in range(8):
            current ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(current - 2**63)
    df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = rows_of(SimHash(tile_size=16, shard_size=shard_size).links(df))
    assert smallest_reachable(fingerprints, edges) == smallest_reachable(
        fingerprints, pairs_within_hamming_radius(fingerprints)
    )


def test_dense_cluster_yields_one_spanning_forest_per_mask(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(40), 2)]
    edges_df = SimHash().links(
        create_small_dataframe(spark, fingerprints, "fingerprint long")
    )
    assert edges_df.count() < len(shard_masks(1, 4)) * len(fingerprints)


@given(st.integers(0, 2**34), st.sets(st.integers(0, 63), max_size=6))
def test_fingerprints_within_radius_share_a_shard(num_shards, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    masks = shard_masks(num_shards, len(flipped_bits))
    assert any(mask & difference == 0 for mask in masks) and max(masks) < 2**63


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-1, 1000 + i) for i in range(300)]
        + [(5000, 5001)] * 3
    )
    edges_df = create_small_dataframe(
        spark, edges + [(7000, 7000)], "left long, right long"
    )
    labels = dict(rows_of(connected_components(edges_df, links_per_task=200)))
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3


def test_deduplicate_keeps_one_document_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (5, text.upper()),
        (4, f"{text} more"),
        (None, text),
        (9, other_text),
        (8, None),
        (7, ""),
    ]
    df = documents(spark, rows)
    assert_rows(
        check_and_select_retained(SimHash().deduplicate(df), df),
        [(3, text), (9, other_text), (7, "")],
    )


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
