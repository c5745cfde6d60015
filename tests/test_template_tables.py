"""Tests for template merging, redundancy detection, families and catalog upserts."""

import random
from itertools import combinations, product
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from logstencil.jobs.catalog_store import CatalogStore
from logstencil.matching import covers
from logstencil.operators import graphs
from logstencil.plans import catalog, exports, inputs
from logstencil.plans.sql import build_sql
from logstencil.runtime import files
from logstencil.runtime.literals import create_literal_df
from logstencil.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.metrics import get_max_operator_output_rows
from tests.support.store import Store


def load_shard_templates(store) -> list:
    return brute_force.tokenize_rows(store.rows("shard_templates"))


def expected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_merge_templates(spark, store):
    expected = [
        cluster.row()
        for cluster in brute_force.merge_templates(load_shard_templates(store))
    ]
    assert_same_rows(exports.merge_templates(spark, store.path), expected)


def test_merge_until_stable(spark, store):
    clusters = brute_force.merge_templates(load_shard_templates(store))
    while len(merged := brute_force.merge_templates(clusters)) < len(clusters):
        clusters = merged
    assert_same_rows(
        exports.merge_until_stable(spark, store.path),
        [cluster.row() for cluster in clusters],
    )


def test_cover_counts_do_not_materialize_all_pairs(spark, tmp_path):
    variants = [
        " ".join(tokens)
        for tokens in product(*((word, "<*>") for word in "abcdefghijkl"))
    ]
    rows = [
        (seq, 0, "s", "service", template, 1, 0.5)
        for seq, template in enumerate(variants)
    ]
    redundant_df = exports.redundant_templates(
        spark, Store.create(tmp_path, shard_templates=rows).path
    )
    # Each non-empty proper subset of a variant's constant tokens gives one covering template.
    cover_counts = {
        template: 2 ** (12 - template.count("<*>")) - 2 for template in variants
    }
    expected = {
        template: count for template, count in cover_counts.items() if count > 0
    }
    assert {row.template: row.cover_count for row in redundant_df.collect()} == expected
    assert get_max_operator_output_rows(redundant_df) < sum(expected.values()) / 5


def test_cover_counts_aggregate_across_blocks_and_lanes(
    spark, store, monkeypatch, set_conf
):
    monkeypatch.setattr(covers, "BLOCK_TOKENS", 20)
    monkeypatch.setattr(covers, "LANE_TOKENS", 50)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        exports.redundant_templates(spark, store.path),
        store.query(build_sql("redundant_templates")),
    )


def test_redundant_templates_handles_duplicate_seq_across_runs(spark, tmp_path):
    templates = ["a b", "a <*>", "c d"]
    rows = [
        (1, run_ts, "s", "service", template, 1, 0.5)
        for run_ts, template in enumerate(templates)
    ]
    assert_same_rows(
        exports.redundant_templates(
            spark, Store.create(tmp_path, shard_templates=rows).path
        ),
        [("service", "a b", 1, 1, "a <*>")],
    )


def is_one_edit_apart(left: tuple, right: tuple) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_template_families(spark, store):
    rows_by_key = group_by_key(
        load_shard_templates(store), lambda row: (row.log_type, tuple(row.tokens))
    )
    rows_by_key |= group_by_key(
        [r for r in store.rows("shard_templates") if not r.template.split()],
        lambda r: (r.log_type, ()),
    )
    eligible_keys = [key for key in rows_by_key if len(key[1]) >= 4]
    edges = [
        (a, b)
        for a, b in combinations(eligible_keys, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    expected = []
    for (log_type, tokens), family in expected_components(rows_by_key, edges).items():
        members = [row for key in family for row in rows_by_key[key]]
        aggregates = (
            min(row.seq for row in members),
            len(family),
            sum(row.line_count for row in members),
        )
        expected.append((log_type, " ".join(tokens), *aggregates))
    assert_same_rows(exports.template_families(spark, store.path), expected)


def test_connected_components_with_edges_split_across_tasks(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 500)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:350]
    remaining_nodes = nodes[350:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [tuple(rng.choices(remaining_nodes, k=2)) for _ in range(100)]
    roots_df = graphs.find_connected_components(
        create_literal_df(spark, edges, "node BIGINT, other BIGINT")
    )
    expected = [
        (node, min(component))
        for node, component in expected_components(nodes, edges).items()
        if node != min(component)
    ]
    assert_same_rows(roots_df, expected)


def test_call_chains_have_no_length_limit(spark):
    cycle_edges = [("e", str(n), str((n + 1) % 70)) for n in range(70)]
    chains_df = graphs.find_shortest_call_chains(
        create_literal_df(
            spark, cycle_edges, "env STRING, caller STRING, callee STRING"
        )
    )
    assert_same_rows(
        chains_df,
        [
            ("e", str(a), str(b), (b - a) % 70)
            for a in range(70)
            for b in range(70)
            if a != b
        ],
    )


def expected_updated_catalog(store) -> list[tuple]:
    existing_clusters = [
        brute_force.Cluster(
            SimpleNamespace(
                **vars(row), seq=row.template_id, tokens=row.template.split()
            )
        )
        for row in store.rows("known_templates")
    ]
    rows = []
    for index, cluster in enumerate(
        brute_force.merge_templates(load_shard_templates(store), existing_clusters)
    ):
        origin, action = "shard", "inserted"
        if index < len(existing_clusters):
            origin = "catalog"
            action = "updated" if len(cluster.members) > 1 else "unchanged"
        rows.append(
            (
                origin,
                cluster.seq,
                cluster.log_type,
                cluster.template,
                cluster.line_count,
                action,
            )
        )
    return rows


def test_catalog_upsert_is_idempotent(spark, store, tmp_path):
    for _ in range(2):
        assert_same_rows(
            catalog.upsert_template_catalog(spark, store.path, str(tmp_path)),
            expected_updated_catalog(store),
        )


def test_incremental_catalog_upsert_recovers_from_interrupted_commit(
    spark, odd, tmp_path, monkeypatch
):
    catalog_store = CatalogStore(spark, str(tmp_path))
    exports_df = inputs.load_exports(spark, odd.path)
    with pytest.raises(RuntimeError, match="initialized"):
        catalog_store.absorb(exports_df)
    catalog_store.initialize(inputs.catalog(spark, odd.path))
    catalog_store.absorb(
        exports_df.filter(f"seq < {odd.rows('shard_templates')[200].seq}")
    )
    rows_before_failure = to_tuples(catalog_store.entries())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", Mock(side_effect=InterruptedError))
        # A killed process skips cleanup, leaving its fully written staging output on disk.
        patch.setattr(files.TemporaryFolder, "__exit__", lambda *args: None)
        catalog_store.absorb(exports_df)
    assert_same_rows(catalog_store.entries(), rows_before_failure)
    catalog_store.absorb(exports_df)
    assert_same_rows(catalog_store.entries(), expected_updated_catalog(odd))


def test_catalog_upsert_handles_seq_reset_in_later_run(spark, empty, tmp_path):
    catalog_store = CatalogStore(spark, str(tmp_path))
    catalog_store.initialize(inputs.catalog(spark, empty.path))
    for run_ts, template in ((100, "up"), (200, "up"), (200, "up"), (300, "down")):
        export_row = (1, run_ts, "shard", "service", template, 5, 0.5)
        catalog_store.absorb(
            create_literal_df(spark, [export_row], SCHEMAS["shard_templates"])
        )
    assert_same_rows(
        catalog_store.entries().select("template", "line_count"),
        [("up", 10), ("down", 5)],
    )
