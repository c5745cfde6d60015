"""Count the more general templates that cover each template, without enumerating the pairs.

The number of covering pairs is quadratic in the number of variants of a log statement. Each
general template is indexed by its rarest constant token, its *probe*, which every template it
covers must contain. Templates sharing a probe are hashed into blocks of bounded size. A candidate
containing the probe is tested against a whole block at once, using one bit per block member.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from logstencil.functions.text import WILDCARD, count_wildcards
from logstencil.operators.lines import with_tokens
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups

# A task indexes one block of a probe's general templates and streams one bucket (lane) of its candidates.
BLOCK_TOKENS = 100_000
LANE_TOKENS = 500_000
_TOKEN_KEYS = ["log_type", "n_tokens", "position", "token"]
_TILE_KEYS = [*_TOKEN_KEYS, "block", "lane"]
_COVER_COUNT_SCHEMA = "number BIGINT, covers BIGINT, wildcards INT, cover STRING"


def _count_covers_in_tile(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Count each candidate's covers. Block members must come first, most specific to least."""
    members = []
    template_bits = {}
    token_masks = defaultdict(int)
    for is_candidate, wildcards, template, row_id in rows:
        indexed_tokens = enumerate(template.split(" "))
        if not is_candidate:
            bit = template_bits[template] = 1 << len(members)
            members.append((wildcards, template))
            for token_key in indexed_tokens:
                token_masks[token_key] |= bit
            continue
        cover_mask = (1 << len(members)) - 1 - template_bits.get(template, 0)
        for position, token in indexed_tokens:
            cover_mask &= token_masks.get((position, token), 0) | token_masks.get(
                (position, WILDCARD), 0
            )
            if not cover_mask:
                break
        else:
            yield row_id, cover_mask.bit_count(), *members[
                (cover_mask & -cover_mask).bit_length() - 1
            ]


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("template"), col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))


def with_covers(templates: DataFrame) -> DataFrame:
    """Filter distinct, whitespace-normalized ``log_type, template`` rows to those with a cover.

    Adds ``cover_count`` and ``closest_cover`` (fewest wildcards, then lexicographically first).
    """
    templates_with_id = materialize(
        templates.withColumn("number", monotonically_increasing_id())
    )
    cover_stats = (
        _count_covers_by_block(with_tokens(templates_with_id, "template"))
        .groupBy("number")
        .agg(
            F.sum("covers").alias("cover_count"),
            expr("min(struct(wildcards, cover)).cover AS closest_cover"),
        )
    )
    return templates_with_id.join(cover_stats, "number").drop("number")


def _count_covers_by_block(templates: DataFrame) -> DataFrame:
    """Return one row per template and covering block. Each cover is counted exactly once."""
    templates = templates.withColumn("wildcards", count_wildcards("tokens"))
    exploded = templates.select("*", posexplode("tokens").alias("position", "token"))
    constants = exploded.filter(col("token") != WILDCARD).select(
        "number", "wildcards", *_TOKEN_KEYS
    )
    token_frequencies = constants.groupBy(*_TOKEN_KEYS).agg(count("*").alias("holders"))
    probes = materialize(
        constants.filter("wildcards > 0")
        .join(token_frequencies, _TOKEN_KEYS)
        .groupBy("number", "log_type", "n_tokens")
        .agg(expr("min(struct(holders, position, token)) AS probe"))
        .select("number", "log_type", "n_tokens", "probe.*")
    )
    bucket_counts = materialize(
        probes.groupBy(*_TOKEN_KEYS).agg(
            expr(f"ceil(count(*) * n_tokens / {BLOCK_TOKENS}) AS blocks"),
            expr(f"ceil(max(holders) * n_tokens / {LANE_TOKENS}) AS lanes"),
        )
    )

    def assign_tiles(
        token_rows: DataFrame, is_candidate: bool, block: Column, lane: Column
    ) -> DataFrame:
        # Join the template text last to avoid copying long templates once per token.
        probe_hits = token_rows.select("number", *_TOKEN_KEYS).join(
            bucket_counts, _TOKEN_KEYS
        )
        with_text = probe_hits.join(
            templates.select("number", "wildcards", "template"), "number"
        )
        bucketed = with_text.withColumns(
            {"is_holder": lit(is_candidate), "block": block, "lane": lane}
        )
        return bucketed.select(
            *_TILE_KEYS, "is_holder", "wildcards", "template", "number"
        )

    members = assign_tiles(
        probes, False, _hash_bucket("blocks"), _explode_buckets("lanes")
    )
    candidates = assign_tiles(
        constants, True, _explode_buckets("blocks"), _hash_bucket("lanes")
    )
    sort_cols = ["is_holder", "wildcards", "template"]
    return map_sorted_groups(
        members.union(candidates),
        _TILE_KEYS,
        sort_cols,
        _count_covers_in_tile,
        _COVER_COUNT_SCHEMA,
    ).drop(*_TILE_KEYS)
