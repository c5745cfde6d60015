"""Blocking keys. A line is only compared with the clusters that share its length and route."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, get, when

from logstencil.functions.regex import to_jvm_regex
from logstencil.functions.text import WILDCARD, tokens
from logstencil.operators.ranking import top_n_per_group
from logstencil.runtime.scratch import materialize
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings

_TREE_KEYS = ["log_type", "n_tokens"]
_DIGIT = re.compile("[0-9]")
_PUNCTUATION = re.compile("[^A-Za-z0-9_]")


def _volatility(token: Column) -> Column:
    """Score how likely a token is to be a variable: 2 with a digit, 1 with punctuation, else 0."""
    has_punctuation = token.rlike(to_jvm_regex(r"\W")).cast("int")
    return when(token.rlike(to_jvm_regex(r"\d")), 2).otherwise(has_punctuation)


def with_route(
    lines: DataFrame, route_length: int = DEFAULT_SETTINGS.route_length
) -> DataFrame:
    """Add ``route``: up to ``route_length`` stable tokens taken from either end of each line.

    Each key is the less volatile of the first and last remaining tokens, or the first if both are
    plain words. Any other tie emits the wildcard and consumes the first token.
    """
    first_token = get("tokens", "_front")
    last_token = get("tokens", "_back")
    volatility_columns = {
        "_first": _volatility(first_token),
        "_last": _volatility(last_token),
    }
    step_columns = {
        "route": expr(f"""
            CASE WHEN _front > _back THEN route ELSE array_append(route,
                CASE WHEN _first > _last THEN get(tokens, _back)
                     WHEN _first = _last AND _first > 0 THEN '{WILDCARD}'
                     ELSE get(tokens, _front) END) END"""),
        "_front": expr("if(_first > _last, _front, _front + 1)"),
        "_back": expr("if(_first > _last, _back - 1, _back)"),
    }
    routed = lines.selectExpr(
        "*",
        "CAST(array() AS ARRAY<STRING>) AS route",
        "0 AS _front",
        "n_tokens - 1 AS _back",
    )
    for _ in range(route_length):
        routed = routed.withColumns(volatility_columns).withColumns(step_columns)
    return routed.drop("_front", "_back", *volatility_columns)


def compute_ascii_route(words: list[str], route_length: int) -> list[str]:
    """Compute the same route as :func:`with_route` for an ASCII line split on spaces."""
    if words == [""]:
        return []
    route, front, back = [], 0, len(words) - 1
    while front <= back and len(route) < route_length:
        front_volatility = _ascii_volatility(words[front])
        back_volatility = _ascii_volatility(words[back])
        if front_volatility > back_volatility:
            route.append(words[back])
            back -= 1
        else:
            route.append(
                WILDCARD if front_volatility == back_volatility > 0 else words[front]
            )
            front += 1
    return route


def _ascii_volatility(word: str) -> int:
    if word.isalpha():
        return 0
    return 2 if _DIGIT.search(word) else 1 if _PUNCTUATION.search(word) else 0


def cap_fanout(
    lines: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Route lines so that no parent node has more than ``max_children`` keys.

    A parent keeps the keys that arrived first; later ones overflow to the wildcard key. Returns
    ``seq, log_type, n_tokens, route, overflowed``. The ranking runs on distinct routes only.
    """
    routed = materialize(
        with_route(lines, settings.route_length).select("seq", *_TREE_KEYS, "route")
    )
    routes = routed.groupBy(*_TREE_KEYS, "route").agg(F.min("seq").alias("seq"))
    routes = routes.withColumn("capped", F.slice("route", 1, 0))
    parent_keys = [*_TREE_KEYS, "capped"]
    for level in range(settings.route_length):
        routes = routes.withColumn("key", get("route", level))
        literal_children = routes.filter(col("key") != WILDCARD).groupBy(
            *parent_keys, "key"
        )
        first_seen = literal_children.agg(F.min("seq").alias("arrival"))
        retained_children = top_n_per_group(
            first_seen, parent_keys, ["arrival"], settings.max_children - 1
        )
        routes = materialize(
            routes.join(retained_children, [*parent_keys, "key"], "left").selectExpr(
                *_TREE_KEYS,
                "route",
                "seq",
                f"""if(key IS NULL, capped, array_append(capped, nvl2(rank, key, '{WILDCARD}')))
                    AS capped""",
            )
        )
    rerouted = routes.filter("capped != route").drop("seq")
    return routed.join(rerouted, [*_TREE_KEYS, "route"], "left").selectExpr(
        "seq",
        *_TREE_KEYS,
        "coalesce(capped, route) AS route",
        "capped IS NOT NULL AS overflowed",
    )


def profile_routes(clusters: DataFrame) -> DataFrame:
    """Count the children, clusters and lines under each node of the clusters' routing trees."""
    nodes = (
        clusters.withColumn("keys", tokens(col("route")))
        .withColumn("key_count", expr("explode(sequence(0, size(keys)))"))
        .withColumn("prefix", expr("array_join(slice(keys, 1, key_count), ' ')"))
    )
    return nodes.groupBy(*_TREE_KEYS, "prefix", "key_count").agg(
        count_distinct(get("keys", "key_count")).alias("child_count"),
        count("*").alias("cluster_count"),
        F.sum("line_count").alias("line_count"),
    )
