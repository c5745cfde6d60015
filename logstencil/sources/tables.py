"""Schemas and readers for log store tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.runtime.files import escape_glob

SCHEMAS = {
    "log_records": """seq BIGINT, env STRING, source_file STRING, log_id STRING, timestamp STRING,
        cmdb_id STRING, log_name STRING, value STRING""",
    "plain_lines": "seq BIGINT, file_path STRING, line_text STRING",
    "csv_lines": "seq BIGINT, file_path STRING, line_text STRING",
    "shard_templates": """seq BIGINT, run_ts BIGINT, shard STRING, log_type STRING,
        template STRING, line_count BIGINT, st DOUBLE""",
    "known_templates": """template_id BIGINT, log_type STRING, template STRING,
        line_count BIGINT, st DOUBLE""",
    "mask_rules": "rule_id BIGINT, log_type STRING, pattern STRING, replacement STRING",
    "line_labels": "seq BIGINT, event_label STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_mask_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read mask rules from JSON lines if ``path`` ends in .json or .jsonl, else from Parquet."""
    reader = spark.read.schema(SCHEMAS["mask_rules"])
    if path.endswith((".json", ".jsonl")):
        return reader.json(escape_glob(path), mode="FAILFAST")
    return reader.parquet(escape_glob(path))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream new Parquet files from ``folder`` recursively, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(folder))
