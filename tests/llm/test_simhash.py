"""Tests for SimHash fingerprinting and BK-tree near-duplicate search."""

import random
from itertools import combinations

import numpy as np
import pytest

from logstencil.llm import queries
from logstencil.llm.dedup import bk_trees
from logstencil.llm.dedup.simhash import drop_near_duplicates, cluster_by_simhash
from logstencil.operators import lookups
from logstencil.operators.graphs import find_connected_components
from logstencil.runtime.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows


def make_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by flipping 1-5 bits of earlier ones, from five random seeds."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(set(fingerprints)) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return list(dict.fromkeys(fingerprints))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    return brute_force.lowest_reachable(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_search_returns_exactly_the_nodes_within_radius_in_target_tree(
    monkeypatch, radius
):
    monkeypatch.setattr(bk_trees, "_FRONTIER", 50)
    nodes = np.array(make_near_duplicate_fingerprints(300), np.uint64)
    sizes = np.array([1, 99, 200])
    forest = bk_trees.BKForest(nodes, *bk_trees.build_forest(nodes, sizes), sizes)
    tree_ids = np.arange(300) % 3
    matches = [
        pair for batch in forest.search(nodes, tree_ids, radius) for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count(nodes[:, None] ^ nodes) <= radius
    in_tree = tree_ids[:, None] == np.repeat(range(3), sizes)
    assert sorted(matches) == list(zip(*np.nonzero(within_radius & in_tree)))


@pytest.mark.parametrize(
    ("radius", "shard_nodes", "broadcast_bytes"),
    [(3, 64, 1 << 20), (3, 1e-6, 0), (4, 64, 0)],
)
def test_hamming_edges_preserve_components_across_trees_in_a_shard(
    spark, monkeypatch, set_conf, radius, shard_nodes, broadcast_bytes
):
    monkeypatch.setattr(bk_trees, "MAX_TREE_NODES", 4)
    monkeypatch.setattr(bk_trees, "_TYPICAL_SHARD_NODES", shard_nodes)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    fingerprints = dict(enumerate(make_near_duplicate_fingerprints(400)))
    rows = [(to_signed_int64(value), key) for key, value in fingerprints.items()]
    fingerprints_df = create_literal_df(spark, rows, "fingerprint BIGINT, id BIGINT")
    assert_same_rows(
        find_connected_components(bk_trees.find_hamming_edges(fingerprints_df, radius)),
        [
            (key, root)
            for key, root in expected_components(fingerprints, radius).items()
            if key != root
        ],
    )


def test_candidate_tree_pairs_match_brute_force_on_skewed_shard(spark):
    fingerprints = sorted(make_near_duplicate_fingerprints(600), key=to_signed_int64)
    shards = [0 if tree % 10 else 1 + tree // 590 for tree in range(len(fingerprints))]
    rows = [
        (shards[tree], tree, tree // 70, node, node, [node])
        for tree, node in enumerate(map(to_signed_int64, fingerprints))
    ]
    schema = (
        "shard LONG, tree LONG, part INT, in_all LONG, in_any LONG, nodes ARRAY<LONG>"
    )
    assert_same_rows(
        bk_trees.find_candidate_tree_pairs(create_literal_df(spark, rows, schema), 3),
        [
            (shards[tree], tree, probe_tree)
            for probe_tree, tree in combinations(range(len(fingerprints)), 2)
            if shards[probe_tree] == shards[tree]
            and (fingerprints[probe_tree] ^ fingerprints[tree]).bit_count() <= 3
        ],
    )


def test_simhash_dedup_handles_edge_cases(spark):
    texts = EDGE_CASE_TEXTS | {
        1: make_random_text(3, 2000),
        2: make_random_text(3, 2000) + " more",
        3: "one  TWO",
        4: "a " * 9,
    }
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = expected_components(fingerprints)
    assert [roots[doc_id] for doc_id in (-6, -5, 2, 3)] == [-7, -7, 1, -3]
    documents_df = add_noise_rows_and_columns(make_documents_df(spark, texts))
    assert_same_rows(
        cluster_by_simhash(documents_df),
        [(n, to_signed_int64(fingerprints[n]), roots[n]) for n in texts],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), {(n, texts[n]) for n in roots.values()}
    )


def test_simhash_dedup_on_sample_corpus(spark, sample):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in get_texts_by_id(sample).items()
    }
    assert_same_rows(
        queries.simhash_dedup(spark, sample.path),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", root)
            for doc_id, root in expected_components(fingerprints).items()
        ],
    )
