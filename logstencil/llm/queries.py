"""Predefined corpus queries. Each takes a SparkSession and a data directory (see ``tables``)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from logstencil.llm.dedup.embeddings import cluster_embeddings
from logstencil.llm.dedup.lines import remove_repeated_lines
from logstencil.llm.dedup.simhash import cluster_by_simhash
from logstencil.llm.dedup.substrings import remove_repeated_substrings
from logstencil.llm.extraction.main_text import extract_main_text
from logstencil.llm.filters.contamination import compute_benchmark_overlap
from logstencil.llm.filters.license_texts import BASE_PHRASES, LICENSE_TEXTS
from logstencil.llm.filters.licenses import find_licenses
from logstencil.llm.filters.quality import (
    QualityModel,
    fit_quality_model,
    score_documents,
)
from logstencil.llm.output.mixing import assign_cyclic_weights, plan_mix
from logstencil.llm.output.token_files import read_token_files, write_token_files
from logstencil.llm.output.tokenizing import Vocabulary
from logstencil.llm.tables import read_table_repartitioned, read_table
from logstencil.runtime.scratch import create_scratch_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def token_planes(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_folder)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes; return per-document stats and a text digest."""
    return remove_repeated_substrings(
        read_table_repartitioned(spark, data_dir, "documents"), 100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard data mix, and its source's target."""
    return plan_standard_mix(
        read_table_repartitioned(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table_repartitioned(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines; return each document's remaining text and removal counts."""
    return remove_repeated_lines(
        read_table_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("spans").cast("long").alias("n_runs"),
        "text",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and flag each cluster's representative."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and best match score."""
    base_phrase_indices = [LICENSE_TEXTS.index(phrase) for phrase in BASE_PHRASES]
    license_matches = find_licenses(
        read_table_repartitioned(spark, data_dir, "documents")
    ).withColumn(
        "base",
        F.filter("matches", lambda match: match.wording.isin(base_phrase_indices)),
    )
    return license_matches.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    return score_documents(
        documents, fit_standard_quality_model(documents, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of matched item ids."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    overlap = compute_benchmark_overlap(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    return extract_main_text(read_table_repartitioned(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def fit_standard_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on about 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_holdout()))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus using ``SOURCE_WEIGHTS``, with at most two copies each."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )


def export_tokens(
    documents: DataFrame,
    output_folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read ``doc_id, start, n_tokens, ids_crc32`` back from them.

    ``output_folder`` defaults to a scratch folder. ``tokenizer_dir`` contains ``TOKENIZER_FILE``
    and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    folder = output_folder or create_scratch_folder(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        documents, folder, Vocabulary(tokenizer_path, end_id=1, by_word=True)
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
