"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables,
and all but the last return the columns of ``documents``. In every stage, extra columns are
ignored, null text is treated as empty, text is never truncated, rows with a null id are dropped,
and empty input produces empty output. Other nulls pass through. Up to the source mixing stage,
rows that share an id are treated as one document.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from logstencil.llm import queries
from logstencil.llm.dedup.simhash import drop_near_duplicates
from logstencil.llm.filters.contamination import drop_contaminated
from logstencil.llm.filters.quality import drop_low_quality
from logstencil.llm.output.mixing import apply_mix
from logstencil.llm.tables import read_table_repartitioned, read_table
from logstencil.runtime.files import escape_glob
from logstencil.runtime.scratch import create_scratch_folder, scratch_scope
from logstencil.runtime.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    model = queries.fit_standard_quality_model(docs, sf_dir)
    return drop_low_quality(docs.select(COLUMNS), model, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target."""
    docs = docs.select(COLUMNS)
    return apply_mix(docs, queries.plan_standard_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files; return its location and checksum."""
    return queries.export_tokens(docs, output_folder)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_planes", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's output from Parquet.

    Each stage writes to a subfolder named after it, under ``output_folder`` if given and in scratch
    space otherwise. The last stage's folder contains the token files.
    """
    folder = output_folder or create_scratch_folder(spark)
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    *preprocessing_stages, (last_name, last_stage) = STAGES
    for name, stage in preprocessing_stages:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{name}"))
    return last_stage(spark, docs, sf_dir, f"{folder}/{last_name}")


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    manifest_df = run(build_session(args.master), args.input, args.output)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
