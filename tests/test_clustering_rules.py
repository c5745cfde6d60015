"""Unit tests for the per-row clustering rules, run without Spark."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logstencil import MiningSettings
from logstencil.folding.rules import LineRule, MergeRule
from tests.support import brute_force

TOKEN_LIST_STRATEGY = st.lists(
    st.sampled_from([*"abcdefg", "1", "2", "x:", "<*>"]), min_size=4, max_size=4
)
THRESHOLD_STRATEGY = st.sampled_from([0.25, 0.3, 0.5, 0.7, 0.75, 1.0])


def run_clustering_rule(rule, rows, levels: int = 0) -> list[tuple]:
    """Return (template, member sequence numbers, threshold) per cluster, in creation order."""
    members = {}
    for row in rows:
        cluster, _ = rule.place(
            row.seq, row.tokens, brute_force.route(row.tokens, levels), row.st
        )
        members.setdefault(cluster, []).append(row.seq)
    return [(cluster.text, seqs, cluster.st) for cluster, seqs in members.items()]


def make_rows(token_lists, thresholds=None) -> list:
    thresholds = thresholds or [0.0] * len(token_lists)
    pairs = enumerate(zip(token_lists, thresholds))
    return [
        SimpleNamespace(seq=seq, tokens=tokens, st=threshold)
        for seq, (tokens, threshold) in pairs
    ]


def mine_clusters(lines: str, **options) -> list[tuple]:
    rows = make_rows([line.split() for line in lines.split("|")])
    return run_clustering_rule(
        LineRule(MiningSettings(depth=4, **options)), rows, levels=1
    )


@pytest.mark.parametrize(
    ("lines", "options", "expected"),
    [
        pytest.param(
            "a b c d|a b x y", {}, {"a b <*> <*>": 2}, id="threshold is inclusive"
        ),
        pytest.param(
            "a b c d|a b x y|a q x y", {}, {"a <*> <*> <*>": 3}, id="one order"
        ),
        pytest.param(
            "a q x y|a b x y|a b c d",
            {},
            {"a <*> x y": 2, "a b c d": 1},
            id="the reverse",
        ),
        pytest.param(
            "1 b c 2|a b c d",
            {},
            {"<*> b c <*>": 2},
            id="falls back to the wildcard key",
        ),
        pytest.param(
            "a b c d|1 b c 2",
            {},
            {"a b c d": 1, "1 b c 2": 1},
            id="never to a named key",
        ),
        pytest.param(
            "<*> <*>|<*> <*>|1 2", {}, {"<*> <*>": 2, "1 2": 1}, id="bare wildcards"
        ),
        pytest.param(
            "a b c|a x y|a x y",
            {"max_children": 2},
            {"a b c": 1, "a x y": 2},
            id="full node",
        ),
    ],
)
def test_known_cases(lines, options, expected):
    cluster_sizes = [
        (text, len(seqs)) for text, seqs, _ in mine_clusters(lines, **options)
    ]
    assert cluster_sizes == list(expected.items())


def test_adaptive_thresholds():
    clusters = mine_clusters("a b c d|a b c x|a b y z", adaptive=True)
    assert clusters == [("a b c <*>", [0, 1], 1.0), ("a b y z", [2], 0.5)]
    assert mine_clusters("a 1 2 b|a 1 3 b", adaptive=True) == [
        ("a 1 <*> b", [0, 1], pytest.approx(0.565465))
    ]


@pytest.mark.parametrize(
    "options", [{"depth": 2}, {"max_children": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        MiningSettings(**options)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(TOKEN_LIST_STRATEGY, min_size=40, max_size=80),
    st.integers(3, 8),
    st.integers(1, 5),
    THRESHOLD_STRATEGY,
    st.booleans(),
)
def test_line_rule_matches_brute_force(
    token_lists, depth, max_children, threshold, adaptive
):
    rows = make_rows(token_lists)
    clusters = brute_force.cluster(rows, depth, max_children, threshold, adaptive)
    rule = LineRule(MiningSettings(depth, max_children, threshold, adaptive))
    assert run_clustering_rule(rule, rows, depth - 3) == [
        (c.template, [m.seq for m in c.members], c.st) for c in clusters
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            TOKEN_LIST_STRATEGY, THRESHOLD_STRATEGY | st.sampled_from([0.0, 1.5])
        ),
        min_size=40,
        max_size=80,
    )
)
def test_merge_rule_matches_brute_force(shard_templates):
    rows = make_rows(*zip(*shard_templates))
    expected = [
        (c.template, [m.seq for m in c.members])
        for c in brute_force.merge_templates(rows)
    ]
    assert [entry[:2] for entry in run_clustering_rule(MergeRule(), rows)] == expected
