"""A persistent template catalog, updated incrementally from the exports of later runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, row_number

from logstencil.operators.lines import tokenize_templates, with_tokens
from logstencil.operators.merging import merge_in_order, prepare_exports
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.sinks.upsert_table import UpsertTable

_ENTRY_SCHEMA = """origin STRING, origin_id BIGINT, since_version INT, log_type STRING, template STRING,
    line_count BIGINT, merged_rows BIGINT, run_ts BIGINT"""
_GROUP_KEYS = ["log_type", "n_tokens"]


class CatalogStore:
    """Stores catalog entries with stable ids and a ledger of the export rows already merged.

    Both share one table, where ledger rows have the origin ``ledger``. Each update commits a single
    new table version, so an interrupted update leaves the catalog unchanged. The ledger is keyed by
    ``run_ts`` and ``seq``, so a later run may restart its sequence numbers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        keys = ["origin", "origin_id", "since_version", "run_ts"]
        self._table = UpsertTable(spark, folder, _ENTRY_SCHEMA, keys)

    def initialize(self, catalog: DataFrame) -> None:
        """Write ``catalog`` as the first version, unless the store is already initialized."""
        if not self._table.versions():
            initial_entries = tokenize_templates(catalog).selectExpr(
                "*",
                "'catalog' AS origin",
                "template_id AS origin_id",
                "0 AS since_version",
                "1L AS merged_rows",
                "bigint(NULL) AS run_ts",
            )
            self._table.upsert(initial_entries, version=0)

    def absorb(self, exports: DataFrame) -> None:
        """Merge export rows into the catalog in ``seq`` order, skipping those already merged."""
        versions = self._table.versions()
        if not versions:
            raise RuntimeError(
                f"no catalog has been initialized in {self._table.folder}"
            )
        version = versions[-1] + 1
        ledger = self._table.read().filter("origin = 'ledger'")
        applied_keys = ledger.selectExpr("run_ts", "origin_id AS seq")
        with scratch_scope():
            valid_exports = prepare_exports(exports).drop("tokens")
            new_exports = materialize(
                valid_exports.join(applied_keys, applied_keys.columns, "anti")
            )
            if not new_exports.isEmpty():
                ledger = new_exports.selectExpr(
                    "'ledger' AS origin", "seq AS origin_id", "run_ts"
                )
                changes = self._changed_entries(new_exports, version)
                self._table.upsert(
                    changes.unionByName(ledger, allowMissingColumns=True), version
                )

    def entries(self) -> DataFrame:
        """Return all entries, with ``action`` showing how each differs from the initial catalog."""
        action_expr = """CASE WHEN origin = 'shard' THEN 'inserted' WHEN merged_rows > 1 THEN 'updated'
                         ELSE 'unchanged' END AS action"""
        return (
            self._stored()
            .selectExpr("*", action_expr)
            .drop("since_version", "merged_rows")
        )

    def _stored(self) -> DataFrame:
        return self._table.read().filter("origin != 'ledger'").drop("run_ts")

    def _changed_entries(self, new_exports: DataFrame, version: int) -> DataFrame:
        # Catalog ids can collide with export positions, so the merge keys entries by insertion order.
        insertion_order = row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy("since_version", "origin_id")
        )
        stored_entries = with_tokens(self._stored(), "template").withColumn(
            "first_seq", insertion_order.cast("long")
        )
        id_mapping = stored_entries.selectExpr(
            *_GROUP_KEYS,
            "first_seq",
            "true AS seeded",
            "origin",
            "origin_id",
            "since_version",
        )
        return (
            merge_in_order(new_exports, resume_from=stored_entries)
            .filter("took_rows")
            .join(id_mapping, [*_GROUP_KEYS, "first_seq", "seeded"], "left")
            .fillna({"origin": "shard", "since_version": version})
            .withColumn("origin_id", coalesce("origin_id", "first_seq"))
        )
