"""Single-pass fold: apply the clustering rules to each group of rows within one task.

Input rows have the group keys, ``seq`` and ``text`` (tokens joined by single spaces). Optional
columns are ``route`` (keys joined by spaces), the similarity threshold ``st``, the weights
``line_count`` and ``row_count``, and ``labelled``, which requests the row's cluster assignment in
the output. Two kinds of row only initialize state: a ``seeded`` row is an existing cluster, and a
row with a ``row_count`` of 0 is replayed to update the clusters without being counted or emitted.

For each group and ``rule``, the output has one row per cluster and one assignment row per input row
that was labelled or *state-changing* (``shaping``), meaning that it created a cluster, generalized
its template or raised its threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import repeat, takewhile
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from logstencil.folding.rules import Cluster, LineRule, MergeRule
from logstencil.runtime.sorted_groups import map_sorted_groups

RuleFactory = Callable[[], LineRule | MergeRule]

_MAX_CACHED_TOKENS = 500_000
# The optional columns with their defaults in SQL and Python, in the order that _fold_rows unpacks.
_COLUMN_DEFAULTS = {
    "route": ("''", ""),
    "st": ("0D", 0.0),
    "line_count": ("1L", 1),
    "row_count": ("1L", 1),
    "labelled": ("false", False),
    "seeded": ("false", False),
    "digits": ("0", 0),
    "drift": ("0L", 0),
}
_FOLD_OUTPUT_SCHEMA = """
    rule INT, first_seq BIGINT, seq BIGINT, text STRING, route STRING, st DOUBLE,
    shaping BOOLEAN, labelled BOOLEAN,
    seeded BOOLEAN, line_count BIGINT, row_count BIGINT, digits INT, drift BIGINT
"""
_EMPTY_REPORT_FIELDS = (False, False)
_EMPTY_CLUSTER_FIELDS = (None,) * 5
_EMPTY_SEEN_FIELDS = (None,) * 3


def _fold_rows(
    new_rules: Sequence[RuleFactory], rows: Iterator[tuple], padding: tuple = ()
) -> Iterator[tuple]:
    # Cache each text's assignment until a row changes the state of its candidate clusters.
    rule_states = [
        (index, rule_factory(), {}) for index, rule_factory in enumerate(new_rules)
    ]
    rows = map(add, rows, repeat(padding))
    for (
        seq,
        text,
        route,
        st,
        line_count,
        row_count,
        labelled,
        seeded,
        digits,
        drift,
    ) in rows:
        tokens = None
        for index, rule, cache in rule_states:
            cluster, scope, cached_version = cache.get((text, st), _EMPTY_SEEN_FIELDS)
            state_changed = False
            if seeded:
                cluster = Cluster(seq, text.split(" "), st, tuple(route.split()))
                cluster.seeded, cluster.digits, cluster.drift = True, digits, drift
                rule.admit(cluster)
            elif cluster is None or scope.changes != cached_version:
                tokens = tokens or text.split(" ")
                cluster, state_changed = rule.place(seq, tokens, route.split(), st)
                if len(cache) * len(tokens) > _MAX_CACHED_TOKENS:
                    cache.clear()
                if not state_changed:
                    cache[text, st] = cluster, (scope := rule.scope), scope.changes
            cluster.line_count += line_count
            cluster.row_count += row_count
            if row_count and not seeded:
                cluster.last_seq = seq
                if state_changed or labelled:
                    assignment = (
                        index,
                        cluster.first_seq,
                        seq,
                        text,
                        route,
                        st,
                        state_changed,
                        labelled,
                    )
                    yield assignment + _EMPTY_CLUSTER_FIELDS
    for index, rule, _ in rule_states:
        yield from (
            _build_cluster_row(index, cluster)
            for cluster in rule.clusters()
            if cluster.row_count
        )


def _build_cluster_row(rule_index: int, cluster: Cluster) -> tuple:
    template_fields = (
        cluster.first_seq,
        cluster.last_seq,
        cluster.text,
        " ".join(cluster.route),
        cluster.st,
    )
    stats_fields = (
        cluster.seeded,
        cluster.line_count,
        cluster.row_count,
        cluster.digits,
        cluster.drift,
    )
    return (rule_index, *template_fields, *_EMPTY_REPORT_FIELDS, *stats_fields)


def with_defaults(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and the fold's input columns, using defaults for missing optional columns."""
    present_cols = set(rows.columns)
    optional_exprs = (
        name if name in present_cols else f"{sql} {name}"
        for name, (sql, _) in _COLUMN_DEFAULTS.items()
    )
    return rows.selectExpr(*keys, "seq", "text", *optional_exprs)


def fold_once(
    parts: Sequence[DataFrame],
    keys: Sequence[str],
    new_rules: Sequence[RuleFactory],
    order: Sequence[Column | str] = ("seq",),
    partitions: int | None = None,
    placement: Column | None = None,
) -> DataFrame:
    """Fold the union of ``parts`` with each rule, processing seeds first and then by ``order``."""
    rows = reduce(DataFrame.union, (with_defaults(part, keys) for part in parts))
    # Trailing columns that are missing from every part are filled in by the task, not shuffled.
    present_cols = {name for part in parts for name in part.columns}
    missing_cols = list(
        takewhile(lambda name: name not in present_cols, reversed(_COLUMN_DEFAULTS))
    )[::-1]
    rows = rows.drop(*missing_cols)
    fold_fn = partial(
        _fold_rows,
        new_rules,
        padding=tuple(_COLUMN_DEFAULTS[name][1] for name in missing_cols),
    )
    sort_order = [desc("seeded"), *order] if "seeded" in present_cols else order
    return map_sorted_groups(
        rows, keys, sort_order, fold_fn, _FOLD_OUTPUT_SCHEMA, partitions, placement
    )


def select_clusters(output: DataFrame) -> DataFrame:
    """Select the non-empty clusters from a fold's output."""
    clusters = output.filter("row_count IS NOT NULL").drop("shaping", "labelled")
    return clusters.withColumn("took_rows", col("seq").isNotNull()).drop("seq")


def fold_bounded_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rule_factory: RuleFactory,
    partitions: int | None = None,
) -> DataFrame:
    """Return each group's clusters. The caller must ensure that every group fits in one task."""
    return select_clusters(fold_once([rows], keys, [rule_factory], order, partitions))
