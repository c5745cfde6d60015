"""Similarity join between log lines and a large catalog, tiled to bound the work per task.

For each log type and token count, templates are hash-partitioned into *blocks* and lines into
*lanes*. A task indexes one block by probe token (see :mod:`~logstencil.matching.probe_join`) and
streams one lane through the index. A line is shuffled once per block with its token count, and
candidate pairs are never shuffled.

Exact matches have the highest possible score, and most lines have one. The best-match search
therefore starts with a hash lookup by *shape*, the positions of a template's constant tokens. This
costs one lookup per shape, regardless of how many templates share it.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from logstencil.folding.rules import Cluster, Rivals
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups

BLOCK_TOKENS = 500_000
LANE_TOKENS = 1_000_000
_FEW_CANDIDATES = 32
_COUNTED_PER_SCORE = 256
_GROUP_KEYS = ["log_type", "n_tokens"]
_TILE_KEYS = [*_GROUP_KEYS, "block", "lane"]
_MATCH_SCHEMA = "_line BIGINT, template_id BIGINT, score DOUBLE, wildcards INT"


class _ProbeIndex:
    """Inverted index of templates by probe. Those requiring no matching constant use the key None."""

    def __init__(self, templates: list[Cluster]) -> None:
        self._rivals = Rivals()
        self._filed = defaultdict(list)
        self._rivals.clusters = templates
        self._shapes = {}
        self._shapes_by_probe = defaultdict(dict)
        self._most_probed = _FEW_CANDIDATES + len(templates) // _COUNTED_PER_SCORE
        frequencies = Counter(
            pos_token
            for template in templates
            for pos_token in enumerate(template.pattern)
        )
        for template in templates:
            min_overlap = math.ceil(template.st * template.constants - 1e-9)
            constants = [
                pos_token
                for pos_token in enumerate(template.pattern)
                if pos_token[1] is not None
            ]
            rarest = sorted(constants, key=frequencies.get)[
                : template.constants - min_overlap + 1
            ]
            for probe in rarest if min_overlap else [None]:
                self._filed[probe].append(template)
            if constants:
                self._file_by_shape(
                    template, tuple(pos for pos, _ in constants), rarest[0]
                )

    def _file_by_shape(self, template: Cluster, shape: tuple, probe: tuple) -> None:
        getter, templates = self._shapes.setdefault(shape, (itemgetter(*shape), {}))
        constants = getter(template.pattern)
        if template.first_seq <= templates.get(constants, template).first_seq:
            templates[constants] = template
        self._shapes_by_probe[probe][getter] = templates

    def exact_fits(self, tokens: list[str]) -> list[Cluster]:
        """Return the templates whose constants all match ``tokens``.

        All-wildcard templates are excluded, and duplicates resolve to the lowest ``first_seq``.
        """
        return [
            template
            for shapes in filter(
                None, map(self._shapes_by_probe.get, enumerate(tokens))
            )
            for getter, templates in shapes.items()
            if (template := templates.get(getter(tokens)))
        ]

    def candidates(self, tokens: list[str]) -> Iterable[Cluster]:
        """Return a superset of the templates whose similarity threshold ``st`` the tokens meet."""
        postings = list(map(self._filed.get, [None, *enumerate(tokens)], repeat(())))
        # When no token is selective, counting matching constants for all templates at once is cheaper.
        if sum(map(len, postings)) > self._most_probed:
            return self._rivals.shortlist(tokens)
        return set(chain.from_iterable(postings))


def _score_tile(best_only: bool, rows: Iterator[tuple]) -> Iterator[tuple]:
    index = _ProbeIndex([])
    for is_line, group in groupby(rows, itemgetter(0)):
        if not is_line:
            index = _ProbeIndex(
                [Cluster(row_id, text.split(" "), st) for _, row_id, text, st in group]
            )
            continue
        for _, row_id, text, _ in group:
            tokens = text.split(" ")
            exact_matches = index.exact_fits(tokens) if best_only else ()
            matches = [
                (row_id, match.first_seq, 1.0, len(tokens) - match.constants)
                for match in exact_matches
            ] or [
                (row_id, template.first_seq, score, len(tokens) - template.constants)
                for template in index.candidates(tokens)
                if (score := template.score(tokens)) >= template.st
            ]
            if best_only and len(matches) > 1:
                matches = [
                    max(matches, key=lambda match: (match[2], match[3], -match[1]))
                ]
            yield from matches


def _count_buckets(
    rows: DataFrame, output_col: str, tokens_per_bucket: int
) -> DataFrame:
    return rows.groupBy(*_GROUP_KEYS).agg(
        expr(f"sum(n_tokens) div {tokens_per_bucket} + 1 AS {output_col}")
    )


def similarity_join(
    lines: DataFrame, templates: DataFrame, best_only: bool = False, how: str = "inner"
) -> DataFrame:
    """Join lines to similar tokenised templates with the same log type and token count.

    Returns the columns of ``lines`` plus ``template_id, score, wildcards`` for every pair scoring
    at least the template's ``st``. ``best_only`` keeps each line's highest score, breaking ties by
    most wildcards and then lowest id. ``how="left"`` keeps unmatched lines.
    """
    lines_with_id = materialize(
        lines.withColumn("_line", monotonically_increasing_id())
    )
    valid_templates = templates.filter("st <= 1 AND template_id IS NOT NULL")
    valid_templates = materialize(
        valid_templates.select(*_GROUP_KEYS, "template_id", "template", "st")
    )
    block_counts = _count_buckets(valid_templates, "_blocks", BLOCK_TOKENS)
    grid_sizes = materialize(
        block_counts.join(
            _count_buckets(lines_with_id, "_lanes", LANE_TOKENS), _GROUP_KEYS
        )
    )
    tiled_templates = valid_templates.join(grid_sizes, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "pmod(xxhash64(template_id), _blocks) AS block",
        "explode(sequence(0, _lanes - 1)) AS lane",
        "false AS is_line",
        "template_id AS number",
        "template AS text",
        "greatest(st, 0D) AS st",
    )
    tiled_lines = lines_with_id.join(grid_sizes, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "explode(sequence(0, _blocks - 1)) AS block",
        "pmod(xxhash64(_line), _lanes) AS lane",
        "true AS is_line",
        "_line AS number",
        "masked_line AS text",
        "0D AS st",
    )
    score_fn = partial(_score_tile, best_only)
    matches = map_sorted_groups(
        tiled_templates.union(tiled_lines),
        _TILE_KEYS,
        ["is_line"],
        score_fn,
        _MATCH_SCHEMA,
    )
    if best_only:
        best_match = expr(
            "min(struct(-score, -wildcards, template_id, score, wildcards)) AS best"
        )
        matches = matches.groupBy("_line").agg(best_match).select("_line", "best.*")
    match_cols = ["template_id", "score", "wildcards"]
    return lines_with_id.join(
        matches.select("_line", *match_cols), "_line", how
    ).select(*lines.columns, *match_cols)
