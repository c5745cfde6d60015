"""Skew-resistant lookup joins using broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
_NUM_SALTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated uncompressed size is within ``MAX_BROADCAST_BYTES``."""
    remaining_bytes = MAX_BROADCAST_BYTES - df.count() * _ROW_OVERHEAD_BYTES
    payload_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (
        remaining_bytes >= 0
        and (df.select(payload_bytes).first()[0] or 0) <= remaining_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits. Larger tables use a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, unique: str
) -> DataFrame:
    """Left-join a materialized table by broadcast if it fits, or else by :func:`salted_lookup_join`."""
    if fits_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), [key], "left")
    return salted_lookup_join(df, lookup_df, key, unique)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, unique: str
) -> DataFrame:
    """Left-join a lookup table with few rows per ``key``, salting ``df`` to spread out hot keys.

    The salt is a hash of the ``unique`` column. Lookup rows are replicated only for the salts that
    occur with their key, so rare keys add no overhead. The join is null-safe.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(unique), lit(_NUM_SALTS)))
    replicated_lookup = _null_safe_join(
        salted.select(key, "_salt").distinct(), lookup_df, [key], "inner"
    )
    return _null_safe_join(salted, replicated_lookup, [key, "_salt"], "left").drop(
        "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
