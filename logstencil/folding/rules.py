"""The per-row clustering step: assign a text to a cluster, given the current clusters.

The assignment depends on every earlier row, which no Spark aggregate can express. Masking,
partitioning, sorting and aggregation all happen in Spark around this step.

There is one rule for log lines and one for templates. Both assign a text with ``place``, add an
existing cluster with ``admit`` and list their ``clusters``. After an assignment that left the state
unchanged, ``scope`` is the state it depended on: the assignment can be cached for identical texts
until the scope's ``changes`` counter increases.
"""

import math
from array import array
from itertools import repeat
from operator import eq

import numpy as np

from logstencil.functions.text import WILDCARD
from logstencil.operators.routing import compute_ascii_route
from logstencil.settings import MiningSettings

_LINEAR_SCAN_LIMIT = 8
_TOLERANCE = 1e-9


class Cluster:
    """A template with its similarity threshold and counts. Wildcards are None in ``pattern``."""

    def __init__(
        self, first_seq: int, tokens: list[str], st: float, route: tuple = ()
    ) -> None:
        self.first_seq = first_seq
        self.st = st
        self.route = route
        self.pattern = [None if token == WILDCARD else token for token in tokens]
        self.constants = len(tokens) - self.pattern.count(None)
        self.line_count = self.row_count = self.digits = self.drift = 0
        self.last_seq: int | None = None
        self.seeded = False

    @property
    def text(self) -> str:
        return " ".join(
            [WILDCARD if token is None else token for token in self.pattern]
        )

    def score(self, tokens: list[str]) -> float:
        """Return the fraction of the template's constants that ``tokens`` match.

        An all-wildcard template matches only all-wildcard input.
        """
        if self.constants:
            return sum(map(eq, self.pattern, tokens)) / self.constants
        return float(tokens.count(WILDCARD) == len(tokens))

    def widen(self, tokens: list[str]) -> bool:
        """Replace constants that differ from ``tokens`` with wildcards; return whether any did."""
        previous_constants = self.constants
        self.pattern = [
            expected if expected == token else None
            for expected, token in zip(self.pattern, tokens)
        ]
        self.constants = len(tokens) - self.pattern.count(None)
        return self.constants < previous_constants


# The assigned cluster, and whether the assignment changed state that affects later texts.
PlacementResult = tuple[Cluster, bool]


class Rivals:
    """Candidate clusters for the same texts, in insertion order.

    Above ``_LINEAR_SCAN_LIMIT`` clusters, an inverted index from (position, token) to clusters
    prunes most candidates. The index retains constants that have since become wildcards, so it can
    return false positives but never false negatives.
    """

    def __init__(self) -> None:
        self.clusters: list[Cluster] = []
        self.changes = 0
        self._slots: dict[Cluster, int] = {}
        self._holders: dict[tuple, array] = {}
        self._constants = array("d")
        self._thresholds = array("d")

    def shortlist(self, tokens: list[str], st: float | None = None) -> list[Cluster]:
        """Return the clusters whose score might reach ``st`` (default: each cluster's own)."""
        if len(self.clusters) <= _LINEAR_SCAN_LIMIT:
            return self.clusters
        for cluster in self.clusters[len(self._slots) :]:
            self._index(cluster)
        postings = b"".join(map(self._holders.get, enumerate(tokens), repeat(b"")))
        match_counts = np.bincount(
            np.frombuffer(postings, np.int64), minlength=len(self.clusters)
        )
        thresholds = np.frombuffer(self._thresholds) if st is None else st
        min_matches = (thresholds - 2 * _TOLERANCE) * np.frombuffer(self._constants)
        return [
            self.clusters[slot]
            for slot in (match_counts >= min_matches).nonzero()[0].tolist()
        ]

    def add(self, cluster: Cluster) -> None:
        self.changes += 1
        self.clusters.append(cluster)

    def refresh(self, cluster: Cluster) -> None:
        """Update the index with a cluster's current constant count and threshold."""
        self.changes += 1
        if (slot := self._slots.get(cluster)) is not None:
            self._constants[slot], self._thresholds[slot] = (
                cluster.constants,
                cluster.st,
            )

    def _index(self, cluster: Cluster) -> None:
        slot = self._slots[cluster] = len(self._slots)
        self._constants.append(cluster.constants)
        self._thresholds.append(cluster.st)
        for index_key in enumerate(cluster.pattern):
            self._holders.setdefault(index_key, array("q")).append(slot)


class LineRule:
    """Clusters lines of equal token count, comparing each only with its route's leaf clusters."""

    def __init__(self, settings: MiningSettings) -> None:
        self.changes = 0
        self._last_leaf: Rivals | None = None
        self._settings = settings
        self._route_length = settings.route_length
        self._named_keys: dict[tuple, set[str]] = {}
        self._leaves: dict[tuple, Rivals] = {}

    @property
    def scope(self) -> "Rivals | LineRule":
        return self._last_leaf or self

    def clusters(self) -> list[Cluster]:
        return [cluster for leaf in self._leaves.values() for cluster in leaf.clusters]

    def admit(self, cluster: Cluster) -> None:
        """Insert a cluster into the routing tree. New keys under a full node become wildcards."""
        path = ()
        for key in cluster.route:
            child_keys = self._named_keys.setdefault(path, set())
            if key != WILDCARD and len(child_keys) < self._settings.max_children - 1:
                child_keys.add(key)
            path += (key if key in child_keys else WILDCARD,)
        cluster.route = path
        self._leaves.setdefault(path, Rivals()).add(cluster)
        self.changes += 1

    def place(
        self, seq: int, tokens: list[str], route: list[str], st: float
    ) -> PlacementResult:
        """Assign a line to the best-matching cluster in its leaf or a new one. ``st`` is ignored.

        For an ASCII line, ``route`` may be empty and is then computed from the tokens.
        """
        route = route[: self._route_length] or compute_ascii_route(
            tokens, self._route_length
        )
        path, may_reroute = (), False
        for key in route:
            if key != WILDCARD and key not in (
                child_keys := self._named_keys.get(path, ())
            ):
                # Until the node is full, a line in another leaf can add a branch for this key.
                may_reroute = (
                    may_reroute or len(child_keys) < self._settings.max_children - 1
                )
                path += (WILDCARD,)
            else:
                path += (key,)
        leaf = self._leaves.get(path)
        self._last_leaf = None if may_reroute else leaf
        best, best_rank = None, (0.0, 0)
        for cluster in leaf.shortlist(tokens) if leaf else ():
            rank = (cluster.score(tokens), -cluster.constants)
            if rank > best_rank and rank[0] >= cluster.st - _TOLERANCE:
                best, best_rank = cluster, rank
        if best is None:
            return self._found(seq, tokens, route), True
        threshold_raised = self._settings.adaptive and self._tighten(best, tokens)
        generalized = best_rank[0] < 1 and best.widen(tokens)
        if threshold_raised or generalized:
            leaf.refresh(best)
            self.changes += 1
        return best, threshold_raised or generalized

    def _found(self, seq: int, tokens: list[str], route: list[str]) -> Cluster:
        cluster = Cluster(seq, tokens, self._settings.threshold, tuple(route))
        if self._settings.adaptive:
            cluster.digits = sum(map(str.isdecimal, tokens))
            cluster.st = _compute_adaptive_threshold(cluster)
        self.admit(cluster)
        return cluster

    @staticmethod
    def _tighten(cluster: Cluster, tokens: list[str]) -> bool:
        """Raise the threshold for each mismatched token. Drift tracking stops once it reaches 1."""
        if cluster.st >= 1:
            return False
        num_mismatches = len(tokens) - sum(map(eq, cluster.text.split(" "), tokens))
        cluster.drift += num_mismatches
        cluster.st = _compute_adaptive_threshold(cluster)
        return num_mismatches > 0


def _compute_adaptive_threshold(cluster: Cluster) -> float:
    """Return half the first line's non-numeric token ratio plus a drift term, capped at 1."""
    length = len(cluster.pattern)
    digits = cluster.digits
    drift_term = 0.5 * math.log(cluster.drift + 1) / math.log(max(2, digits + 1))
    return min(1.0, 0.5 * (length - digits) / length + drift_term)


class MergeRule:
    """Merges templates of equal token count, comparing each with all entries at its own threshold.

    If ``settle_at`` is set, the final entries are re-merged at that threshold until convergence.
    """

    def __init__(self, settle_at: float | None = None) -> None:
        self._settle_at = settle_at
        self._entries = Rivals()

    @property
    def scope(self) -> Rivals:
        return self._entries

    def clusters(self) -> list[Cluster]:
        while self._settle_at is not None and self._merge_entries():
            pass
        return self._entries.clusters

    def admit(self, cluster: Cluster) -> None:
        self._entries.add(cluster)

    def place(
        self, seq: int, tokens: list[str], route: list[str], st: float
    ) -> PlacementResult:
        """Assign a template to the most similar entry or a new one. ``route`` is ignored."""
        candidates = self._entries.shortlist(tokens, st)
        scores = [entry.score(tokens) for entry in candidates]
        if scores and (best_score := max(scores)) >= st:
            best = candidates[scores.index(best_score)]
            if generalized := best_score < 1 and best.widen(tokens):
                self._entries.refresh(best)
            return best, generalized
        entry = Cluster(seq, tokens, st)
        self.admit(entry)
        return entry, True

    def _merge_entries(self) -> bool:
        old_entries, self._entries = self._entries.clusters, Rivals()
        for old_entry in old_entries:
            entry, _ = self.place(
                old_entry.first_seq, old_entry.text.split(" "), [], self._settle_at
            )
            entry.line_count += old_entry.line_count
            entry.row_count += old_entry.row_count
        return len(self._entries.clusters) < len(old_entries)
