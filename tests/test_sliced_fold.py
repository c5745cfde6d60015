"""Tests that splitting a skewed group into slices gives the same result as a single pass."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from logstencil import MiningSettings
from logstencil.folding import fold
from logstencil.folding.slices import FIRST_SLICE, split_into_slices
from logstencil.operators.clustering import cluster_lines, cluster_with_grid
from logstencil.operators.lines import with_tokens
from logstencil.plans import exports, mining
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples

SETTINGS_GRID = [
    MiningSettings(),
    MiningSettings(depth=6, max_children=3, threshold=0.7),
    MiningSettings(depth=3, threshold=0.8),
    MiningSettings(depth=4, max_children=4, adaptive=True),
]


def make_slow_converging_lines(seed: int, num_lines: int = 400) -> list:
    """Generate equal-length, small-vocabulary lines whose clusters keep changing until the end."""
    rng = random.Random(seed)
    vocabulary = [*"abcdef", "1", "2", "3", "x:", "<*>"]
    return [
        SimpleNamespace(
            seq=3 * n, log_type="service", tokens=rng.choices(vocabulary, k=5)
        )
        for n in range(num_lines)
    ]


def make_lines_df(spark, lines):
    rows = [(line.seq, line.log_type, " ".join(line.tokens)) for line in lines]
    return with_tokens(
        create_literal_df(
            spark, rows, "seq BIGINT, log_type STRING, masked_line STRING"
        )
    )


def expected_clusters(lines, settings: MiningSettings) -> list:
    return brute_force.cluster(
        lines,
        settings.depth,
        settings.max_children,
        settings.threshold,
        settings.adaptive,
    )


@pytest.fixture
def passes(monkeypatch, tiny_slices) -> list:
    """Record each pass over a skewed group's later slices."""
    calls, original_fn = [], fold._still_open
    monkeypatch.setattr(
        fold, "_still_open", lambda *args: calls.append(args) or original_fn(*args)
    )
    return calls


def test_sliced_fold_matches_serial_clusters_and_assignments(spark, passes):
    lines = make_slow_converging_lines(seed=0)
    result = cluster_with_grid(
        make_lines_df(spark, lines), SETTINGS_GRID, assign=lit(True)
    )
    expected = [
        (index, cluster)
        for index, settings in enumerate(SETTINGS_GRID)
        for cluster in expected_clusters(lines, settings)
    ]
    assert len(passes) > 1
    assert_same_rows(
        result.clusters.select(
            "setting", "log_type", "first_seq", "template", "line_count", "st", "route"
        ),
        [
            (index, *cluster.row(), cluster.st, " ".join(cluster.path[2:]))
            for index, cluster in expected
        ],
    )
    assert_same_rows(
        result.assignments.select("setting", "seq", "cluster_seq"),
        [
            (index, member.seq, cluster.seq)
            for index, cluster in expected
            for member in cluster.members
        ],
    )


@pytest.mark.parametrize("settings", [SETTINGS_GRID[1], SETTINGS_GRID[3]])
def test_resuming_from_materialized_clusters_matches_single_pass(
    spark, passes, settings
):
    lines = make_slow_converging_lines(seed=1)
    initial_clusters = materialize(
        cluster_lines(make_lines_df(spark, lines[:60]), settings)
    )
    resumed_clusters = cluster_lines(
        make_lines_df(spark, lines[60:]), settings, resume_from=initial_clusters
    )
    assert_same_rows(
        resumed_clusters.select(
            "log_type", "first_seq", "template", "line_count", "st"
        ),
        [
            (*cluster.row(), cluster.st)
            for cluster in expected_clusters(lines, settings)
        ],
    )


def test_real_logs_converge_in_few_passes(spark, sample, passes):
    expected = [cluster.row() for cluster in brute_force.cluster(sample.lines)]
    assert_same_rows(mining.cluster_ordered(spark, sample.path), expected)
    assert 1 <= len(passes) <= 3


def test_small_wave_size_processes_every_slice(spark, odd, passes, monkeypatch):
    monkeypatch.setattr(fold, "FIRST_WAVE", 2)
    monkeypatch.setattr(fold, "WIDEST_WAVE", 5)
    expected = [cluster.row() for cluster in brute_force.cluster(odd.lines)]
    assert_same_rows(mining.cluster_ordered(spark, odd.path), expected)
    assert passes


def test_slice_filter_pushes_down_seq_range(spark, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    slices_df = create_literal_df(
        spark, [(5, 10, 19), (5, 20, 29)], "n_tokens INT, slice LONG, high LONG"
    )
    filtered_df = materialize(
        make_lines_df(spark, make_slow_converging_lines(seed=0))
    ).filter(fold._build_slice_filter(slices_df))
    filtered_df.explain()
    assert (
        "GreaterThanOrEqual(seq,10), LessThanOrEqual(seq,29)" in capsys.readouterr().out
    )


def test_sliced_merge(spark, store, passes):
    entries = brute_force.merge_templates(
        brute_force.tokenize_rows(store.rows("shard_templates"))
    )
    assert_same_rows(
        exports.merge_templates(spark, store.path), [entry.row() for entry in entries]
    )


def test_slices_are_bounded_and_contiguous_with_skewed_seq(spark):
    seqs = [
        -(2**62),
        *range(-50, 300),
        *range(10**9, 10**9 + 9000, 30),
        *range(2**62, 2**62 + 99),
    ]
    df = create_literal_df(
        spark, [("hot", seq) for seq in seqs] + [("cold", 1)], "kind STRING, seq BIGINT"
    )
    slicing = split_into_slices(
        df, ["kind"], lit(1), lambda total: 10, first_halvings=2
    )
    slices = brute_force.group_by_key(
        sorted(to_tuples(slicing.rows.select("kind", "slice", "seq"))),
        lambda row: row[:2],
    )
    assert max(map(len, slices.values())) <= 30
    assert [
        seq for rows in slices.values() for kind, _, seq in rows if kind == "hot"
    ] == seqs
    assert all(
        lower_bound <= seq for rows in slices.values() for _, lower_bound, seq in rows
    )
    assert {("hot", FIRST_SLICE), ("cold", FIRST_SLICE)} <= slices.keys()
    expected_later_slices = [
        (*key, rows[-1][2]) for key, rows in slices.items() if key[1] != FIRST_SLICE
    ]
    assert_same_rows(slicing.later_slices, expected_later_slices)


def test_initial_slices_start_small_and_double_in_size(spark):
    df = spark.range(1025).selectExpr("'hot' AS kind", "id AS seq")
    slicing = split_into_slices(
        df, ["kind"], lit(1), lambda total: 256, first_halvings=3
    )
    sizes = [
        size for _, size in sorted(to_tuples(slicing.rows.groupBy("slice").count()))
    ]
    assert sizes == [32, 32, 64, 128, 256, 256, 256, 1]


def test_many_duplicates_in_small_file_are_sliced_and_aggregated_before_shuffle(
    spark, monkeypatch
):
    row_counts = []
    original_fold_once = fold.fold_once
    monkeypatch.setattr(
        fold,
        "fold_once",
        lambda dfs, *args: row_counts.append(dfs[0].count())
        or original_fold_once(dfs, *args),
    )
    line = " ".join(["again"] * 100)
    duplicates_df = spark.range(200_000).selectExpr(
        "id seq", "'envoy' log_type", f"'{line}' masked_line"
    )
    clusters = cluster_lines(with_tokens(materialize(duplicates_df)))
    assert_same_rows(clusters.select("template", "line_count"), [(line, 200_000)])
    assert len(row_counts) == 2 and sum(row_counts) < 10_000


def test_group_can_span_arrow_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(100).selectExpr("string(nullif(id % 3, 0)) AS kind", "id")
    grouped_df = map_sorted_groups(
        df,
        ["kind"],
        [desc("id")],
        lambda group: [([n for (n,) in group],)],
        "ids ARRAY<BIGINT>",
    )
    assert_same_rows(
        grouped_df,
        [
            (kind, list(range(remainder, 100, 3))[::-1])
            for remainder, kind in enumerate([None, "1", "2"])
        ],
    )
