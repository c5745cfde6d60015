"""Streaming ingestion of CSV exports."""

from pyspark.sql import SparkSession

from logstencil.operators.lines import mask_and_tokenize, classify_messages
from logstencil.sources.csv_logs import CSV_FILES, csv_records
from logstencil.sources.text_files import stream_folder, update_mirror
from logstencil.streaming.job import StreamJob

_OUTPUT_COLUMNS = (
    "file_path",
    "log_id",
    "timestamp",
    "cmdb_id",
    "log_type",
    "masked_line",
)


def ingest_folder(spark: SparkSession, input_folder: str, folder: str) -> StreamJob:
    """Append each new file's masked lines exactly once to ``<folder>/lines``, partitioned by log type.

    Files with a path component that starts with ``_`` or ``.`` are picked up on each job start.
    """
    source_args = (spark, input_folder, f"{folder}/mirror", CSV_FILES)
    records_df = csv_records(stream_folder(*source_args))
    lines_df = mask_and_tokenize(classify_messages(records_df)).select(*_OUTPUT_COLUMNS)
    table_path = f"{folder}/lines"
    writer = lines_df.writeStream.format("parquet").partitionBy("log_type")
    return StreamJob(
        writer.options(path=table_path, checkpointLocation=f"{folder}/checkpoint"),
        result=lambda: spark.read.schema(lines_df.schema)
        .parquet(table_path)
        .select(*_OUTPUT_COLUMNS),
        prepare=lambda: update_mirror(*source_args),
    )
