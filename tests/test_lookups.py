"""Tests for lookup joins on a skewed join key."""

import pytest

from logstencil.operators import lookups
from logstencil.runtime.literals import create_literal_df
from tests.support.compare import assert_same_rows

KEYS = ["hot"] * 3000 + [None, "cold", "unknown"]
LOOKUP_VALUES = {"hot": 1, None: 2, "cold": 3, "unused": 4}


@pytest.mark.parametrize("limit", [0, lookups.MAX_BROADCAST_BYTES])
def test_lookup_join_broadcasts_small_table_and_salts_large_table(
    spark, monkeypatch, set_conf, capsys, limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    skewed_df = create_literal_df(
        spark, list(enumerate(KEYS)), "id BIGINT, key STRING"
    ).repartition(8)
    lookup_df = create_literal_df(
        spark, list(LOOKUP_VALUES.items()), "key STRING, value INT"
    )
    joined_df = lookups.lookup_join(skewed_df, lookup_df, "key", unique="id")
    assert_same_rows(
        joined_df, [(n, key, LOOKUP_VALUES.get(key)) for n, key in enumerate(KEYS)]
    )
    joined_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == (limit > 0)
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < len(KEYS) / 4
