"""Map-side scoring of lines against a small catalog, without a shuffle.

Each line is compared with dozens of templates, and Spark interprets array comparisons element by
element. Instead, each Arrow batch is deduplicated and compared as matrices of token ids.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logstencil.functions.text import WILDCARD

MAX_TEMPLATES = 10_000
MAX_TOKENS = 1_000_000
_MAX_COMPARISONS_PER_BATCH = 4_000_000
_MATCH_TYPE = "STRUCT<template_id BIGINT, score DOUBLE, wildcards INT>"


class _TemplateBlock(NamedTuple):
    """Templates with the same log type and token count, in tie-break order."""

    ids: np.ndarray
    thresholds: np.ndarray
    wildcards: np.ndarray
    patterns: np.ndarray


def collect_if_small(templates: DataFrame) -> list[dict] | None:
    """Collect tokenized templates to the driver, or return None if they exceed the size limits."""
    projected = templates.select("template_id", "log_type", "tokens", "st")
    rows = [row.asDict() for row in projected.head(MAX_TEMPLATES + 1)]
    if (
        len(rows) > MAX_TEMPLATES
        or sum(len(row["tokens"]) for row in rows) > MAX_TOKENS
    ):
        return None
    return rows


class BroadcastCatalog:
    """An in-memory catalog, already checked to be small enough to send to every task."""

    def __init__(self, templates: Sequence[dict]) -> None:
        vocabulary = sorted(
            {token for template in templates for token in template["tokens"]}
        )
        token_ids = {token: token_id for token_id, token in enumerate(vocabulary)}
        rows_by_key = defaultdict(list)
        for t in sorted(
            templates, key=lambda t: (-t["tokens"].count(WILDCARD), t["template_id"])
        ):
            tokens, wildcards = t["tokens"], t["tokens"].count(WILDCARD)
            # Wildcards never count as equal tokens, unless the template is all wildcards.
            ignored_token = WILDCARD if wildcards < len(tokens) else None
            pattern = [
                -1 if token == ignored_token else token_ids[token] for token in tokens
            ]
            rows_by_key[t["log_type"], len(tokens)].append(
                (t["template_id"], t["st"], wildcards, pattern)
            )
        self._words = pa.array(vocabulary, pa.string())
        self._blocks = {
            key: _TemplateBlock(*map(np.array, zip(*block)))
            for key, block in rows_by_key.items()
        }

    def hits(self, best_only: bool) -> Column:
        """Return an array of the templates whose ``st`` is met by ``log_type, masked_line``."""

        @arrow_udf(f"ARRAY<{_MATCH_TYPE}>")
        def catalog_hits(log_types: pa.Array, lines: pa.Array) -> pa.Array:
            type_codes, line_codes = (
                _factorize(values) for values in (log_types, lines)
            )
            _, unique_indices, inverse_indices = np.unique(
                type_codes * len(lines) + line_codes,
                return_index=True,
                return_inverse=True,
            )
            hits = self._hit_lists(
                log_types.take(unique_indices), lines.take(unique_indices), best_only
            )
            return hits.take(inverse_indices)

        return catalog_hits("log_type", "masked_line")

    def _hit_lists(
        self, log_types: pa.Array, lines: pa.Array, best_only: bool
    ) -> pa.ListArray:
        hit_chunks = [
            (np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))
        ]
        for line_indices, block, scores in self._score_matrices(log_types, lines):
            meets_threshold = scores >= block.thresholds
            if best_only:
                rows = meets_threshold.any(axis=1).nonzero()[0]
                columns = np.where(meets_threshold, scores, -1).argmax(axis=1)[rows]
            else:
                rows, columns = meets_threshold.nonzero()
            hit_chunks.append(
                (
                    line_indices[rows],
                    block.ids[columns],
                    scores[rows, columns],
                    block.wildcards[columns],
                )
            )
        line_indices, template_ids, scores, wildcards = map(
            np.concatenate, zip(*hit_chunks)
        )
        hits = pa.StructArray.from_arrays(
            [template_ids, scores, wildcards.astype(np.int32)],
            ["template_id", "score", "wildcards"],
        )
        sort_order = np.argsort(line_indices, kind="stable")
        offsets = np.searchsorted(line_indices[sort_order], np.arange(len(lines) + 1))
        return pa.ListArray.from_arrays(offsets, hits.take(sort_order))

    def _score_matrices(self, log_types: pa.Array, lines: pa.Array) -> Iterator[tuple]:
        """Yield line indices, template block and lines-by-templates score matrix for each chunk."""
        token_lists = pc.split_pattern(lines, " ")
        token_ids = (
            pc.index_in(token_lists.values, self._words)
            .fill_null(len(self._words))
            .to_numpy()
        )
        offsets = token_lists.offsets.to_numpy()
        indices_by_key = defaultdict(list)
        keys = zip(log_types.to_numpy(zero_copy_only=False), np.diff(offsets).tolist())
        for line_index, key in enumerate(keys):
            indices_by_key[key].append(line_index)
        for key in indices_by_key.keys() & self._blocks.keys():
            block, length = self._blocks[key], key[1]
            is_all_wildcards = block.wildcards == length
            chunk_size = max(1, _MAX_COMPARISONS_PER_BATCH // block.patterns.size)
            for start in range(0, len(indices_by_key[key]), chunk_size):
                line_indices = np.array(indices_by_key[key][start : start + chunk_size])
                token_matrix = token_ids[
                    offsets[line_indices] + np.arange(length)[:, None]
                ]
                match_counts = (
                    token_matrix[:, :, None] == block.patterns.T[:, None, :]
                ).sum(0, np.int32)
                scores = match_counts / np.maximum(length - block.wildcards, 1)
                yield line_indices, block, np.where(
                    is_all_wildcards, match_counts == length, scores
                )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
