"""Tests that compare the mining queries with the brute-force reference implementation."""

import math
from collections import Counter
from functools import cache

import pytest

from logstencil import MiningSettings
from logstencil.operators import generalizing, growth
from logstencil.operators import mining as mining_operators
from logstencil.operators.lines import with_tokens
from logstencil.plans import inputs, mining, tuning
from logstencil.runtime.scratch import materialize
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, read_part_files, to_tuples
from tests.support.laws import assert_valid_mining
from tests.support.odd_rows import SERVICE
from tests.support.store import Store

THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


@cache
def cluster_serially(store) -> list:
    return brute_force.cluster(store.lines)


@cache
def cluster_per_file(store, adaptive: bool = False) -> list:
    return brute_force.cluster_per_shard(
        store.lines, lambda line: line.source_file, adaptive=adaptive
    )


def test_mine_templates_satisfies_invariants(spark, store):
    assert_valid_mining(
        to_tuples(mining.mine_templates(spark, store.path)), store.lines
    )


@pytest.mark.parametrize("adaptive", [False, True])
def test_invariants_hold_with_many_shards_and_merge_levels(
    spark, store, monkeypatch, adaptive
):
    monkeypatch.setattr(mining_operators, "MERGE_FAN_IN", 6)
    templates = mining.mine_templates(
        spark, store.path, MiningSettings(adaptive=adaptive, shards=140)
    )
    assert_valid_mining(to_tuples(templates), store.lines, dissimilar=not adaptive)


def test_mining_does_not_depend_on_partitioning(spark, odd, set_conf):
    lines = inputs.lines(spark, odd.path)
    expected = to_tuples(mining_operators.mine_lines(lines.coalesce(1)))
    set_conf("spark.sql.shuffle.partitions", 13)
    set_conf("spark.sql.adaptive.enabled", "false")
    assert_same_rows(mining_operators.mine_lines(lines.repartition(7)), expected)


def test_untyped_records_do_not_affect_templates(spark, sample, tmp_path):
    untyped_df = spark.range(200_000).selectExpr(
        "-1 - id AS seq", "'other' AS log_name", "'x' value"
    )
    padded_df = inputs.records(spark, sample.path).unionByName(
        untyped_df, allowMissingColumns=True
    )
    padded_df.write.parquet(f"{tmp_path}/log_records.parquet")
    assert_same_rows(
        *(mining.mine_templates(spark, path) for path in (str(tmp_path), sample.path))
    )


def test_max_tasks_limits_tasks_per_stage(spark, odd):
    lines = with_tokens(materialize(inputs.lines(spark, odd.path).repartition(8)))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "throttled")
    throttled_rows = to_tuples(mining_operators.mine_lines(lines, max_tasks=2))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(mining_operators.mine_lines(lines), throttled_rows)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("throttled"))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        == 2
    )


def test_cluster_ordered(spark, store):
    assert_same_rows(
        mining.cluster_ordered(spark, store.path),
        [cluster.row() for cluster in cluster_serially(store)],
    )


def test_cluster_adaptive(spark, store):
    lines = brute_force.tokenize_rows(store.rows("plain_lines"), "line_text")
    expected = [
        (*cluster.row()[1:], cluster.st)
        for cluster in brute_force.cluster(lines, 4, adaptive=True)
    ]
    assert_same_rows(mining.cluster_adaptive(spark, store.path), expected)


def test_cluster_by_shard(spark, store):
    expected = [
        (cluster.members[0].source_file, *cluster.row(), 0.5)
        for cluster in cluster_per_file(store)
    ]
    assert_same_rows(mining.cluster_by_shard(spark, store.path), expected)


def test_reprocessing_a_file_overwrites_only_its_rows(spark, tmp_path):
    def mine_files(store_name: str, **values_by_file: str) -> list[tuple]:
        rows = [
            (n, "e", file, None, None, None, SERVICE, v)
            for n, (file, v) in enumerate(values_by_file.items())
        ]
        store = Store.create(tmp_path / store_name, log_records=rows)
        return mining.cluster_by_shard(spark, store.path, str(tmp_path)).select(
            "source_file", "template"
        )

    mine_files("first", kept="stays", changed="old text", emptied="goes")
    assert_same_rows(
        mine_files("second", changed="new", emptied=" "),
        [("kept", "stays"), ("changed", "new")],
    )


def test_mine_files_then_merge(spark, store):
    expected = [
        entry.row() for entry in brute_force.merge_templates(cluster_per_file(store))
    ]
    assert_same_rows(mining.mine_files_then_merge(spark, store.path), expected)


def test_mine_adaptive_then_merge(spark, store):
    clusters = cluster_per_file(store, adaptive=True)
    assert {cluster.st for cluster in clusters} <= {0.5, 1.0}
    expected = [entry.row() for entry in brute_force.merge_templates(clusters)]
    assert_same_rows(mining.mine_adaptive_then_merge(spark, store.path), expected)


def test_assign_line_clusters(spark, store, tmp_path):
    expected = [
        (m.seq, c.log_type, c.seq, c.template)
        for c in cluster_serially(store)
        for m in c.members
    ]
    assert_same_rows(
        mining.assign_line_clusters(spark, store.path, str(tmp_path)), expected
    )
    assert spark.read.parquet(str(tmp_path / "structured_log")).count() == len(expected)


@pytest.mark.parametrize("many_clusters", [False, True])
def test_match_by_route(spark, store, request, many_clusters):
    if many_clusters:
        request.getfixturevalue("large_catalog")
    leaves = group_by_key(cluster_serially(store), lambda cluster: cluster.path)
    expected = []
    paths = {leaf[:end] for leaf in leaves for end in range(len(leaf) + 1)}
    for duplicates in group_by_key(
        store.lines, lambda line: (line.log_type, *line.tokens)
    ).values():
        line = duplicates[0]
        cluster = brute_force.find_matching_cluster(
            line, brute_force.route(line.tokens, 2), paths, leaves
        )
        best_match = (
            (cluster.seq, brute_force.score(line.tokens, cluster.tokens))
            if cluster
            else (None, None)
        )
        expected.append((line.seq, line.log_type, len(duplicates), *best_match))
    assert_same_rows(mining.match_by_route(spark, store.path), expected)


def test_mine_unmatched_lines(spark, store):
    clusters = brute_force.cluster(
        brute_force.find_unmatched_lines(store.lines, store.rows("known_templates"))
    )
    expected = [(*cluster.row(), cluster.members[0].value) for cluster in clusters]
    assert_same_rows(mining.mine_unmatched_lines(spark, store.path), expected)


def split(lines: list) -> list[list]:
    columns = zip(*(line.tokens for line in lines))
    varying_columns = [
        (len(set(column)), position)
        for position, column in enumerate(columns)
        if len(set(column)) > 1
    ]
    if len(varying_columns) <= len(lines[0].tokens) / 3:
        return [lines]
    groups = group_by_key(lines, lambda line: line.tokens[min(varying_columns)[1]])
    return [subcluster for group in groups.values() for subcluster in split(group)]


@pytest.mark.parametrize("tokens_per_task", [generalizing.TOKENS_PER_TASK, 40])
def test_split_overmerged_templates(spark, store, monkeypatch, tokens_per_task):
    monkeypatch.setattr(generalizing, "TOKENS_PER_TASK", tokens_per_task)
    expected = [
        (
            cluster.log_type,
            cluster.seq,
            subcluster[0].seq,
            " ".join(brute_force.build_template(m.tokens for m in subcluster)),
            len(subcluster),
        )
        for cluster in cluster_serially(store)
        for subcluster in split(cluster.members)
    ]
    assert_same_rows(mining.split_overmerged_templates(spark, store.path), expected)


def test_route_profile(spark, store):
    clusters_by_node = group_by_key(
        (
            (cluster.path[:end], cluster)
            for cluster in cluster_serially(store)
            for end in range(2, len(cluster.path) + 1)
        ),
        lambda pair: pair[0],
    )
    child_counts = Counter(node[:-1] for node in clusters_by_node)
    expected = [
        (
            *node[:2],
            " ".join(node[2:]),
            len(node) - 2,
            child_counts[node],
            len(pairs),
            sum(c.line_count for _, c in pairs),
        )
        for node, pairs in clusters_by_node.items()
    ]
    assert_same_rows(tuning.route_profile(spark, store.path), expected)


def test_compression_summary(spark, store):
    def count_by_type(items) -> Counter:
        return Counter(item.log_type for item in items)

    total, mined, templates = map(
        count_by_type,
        (
            store.messages,
            store.lines,
            brute_force.merge_templates(cluster_per_file(store)),
        ),
    )
    expected = [
        (
            t,
            total[t],
            mined[t],
            templates[t],
            brute_force.round_ratio_half_up(total[t], templates[t], 1),
        )
        for t in ("envoy", "service")
    ]
    assert_same_rows(tuning.compression_summary(spark, store.path), expected)


def test_compare_serial_and_sharded(spark, store):
    counters = [Counter(), Counter()]
    for counter, clusters in zip(
        counters,
        (cluster_serially(store), brute_force.merge_templates(cluster_per_file(store))),
    ):
        for cluster in clusters:
            counter[cluster.log_type, cluster.template] += cluster.line_count
    expected = [
        (*key, counters[0][key], counters[1][key]) for key in counters[0] | counters[1]
    ]
    assert_same_rows(tuning.compare_serial_and_sharded(spark, store.path), expected)


def test_template_growth(spark, store, monkeypatch):
    monkeypatch.setattr(growth, "MIN_SLICE_LINES", 100)
    first_seqs = {cluster.seq for cluster in cluster_serially(store)}
    expected = []
    for log_type, lines in group_by_key(
        store.lines, lambda line: line.log_type
    ).items():
        for decile in range(1, 11):
            prefix = lines[: math.ceil(len(lines) * decile / 10)]
            distinct_count = len({tuple(line.tokens) for line in prefix})
            expected.append(
                (
                    log_type,
                    decile,
                    len(prefix),
                    distinct_count,
                    sum(line.seq in first_seqs for line in prefix),
                )
            )
    assert_same_rows(tuning.template_growth(spark, store.path), expected)


def test_param_sweep(spark, store):
    expected = brute_force.sweep_parameters(
        store.messages, lambda line: line.source_file, (4, 5, 6), THRESHOLDS
    )
    assert_same_rows(tuning.param_sweep(spark, store.path), expected)


def test_write_sweep_csv(spark, odd, tmp_path):
    expected = brute_force.sweep_parameters(
        odd.messages, lambda line: line.source_file, [5], THRESHOLDS
    )
    assert_same_rows(tuning.write_sweep_csv(spark, odd.path, str(tmp_path)), expected)
    header, *rows = read_part_files(tmp_path / "sweep").splitlines()
    assert header == "log_type,depth,st,num_templates,compression_ratio,wildcard_ratio"
    assert len(rows) == len(expected)
