"""Queries that match logs against the catalog of known templates and maintain that catalog."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.jobs.catalog_store import CatalogStore
from logstencil.jobs.rebuild_catalog import (
    export_clusters,
    merge_exports,
    with_matched_lines,
)
from logstencil.matching.catalog import match_lines, find_nearest_templates, score_lines
from logstencil.operators import catalog_health
from logstencil.operators.lines import deduplicate_lines
from logstencil.plans import inputs
from logstencil.runtime.scratch import create_scratch_folder, scratch_scope
from logstencil.sinks.exports import publish_table


def _match_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct_lines = deduplicate_lines(inputs.lines(spark, data_dir))
    return match_lines(distinct_lines, inputs.catalog(spark, data_dir))


def score_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of distinct masked line and template with a similarity of at least 0.5."""
    distinct_lines = deduplicate_lines(inputs.lines(spark, data_dir))
    scored_pairs = score_lines(distinct_lines, inputs.catalog(spark, data_dir))
    return scored_pairs.select("first_seq", "template_id", "score", "wildcards")


def match_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's best-matching template and score, or nulls if it is unmatched."""
    return inputs.matches(spark, data_dir).select(
        "seq", "log_type", "template_id", "score"
    )


def extract_template_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exactly matched lines into structured events: a template id and its wildcard values."""
    catalog = inputs.catalog(spark, data_dir)
    events = catalog_health.with_parameters(inputs.matches(spark, data_dir), catalog)
    return events.select("seq", "template_id", "parameters")


def wildcard_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each wildcard's values to distinguish true variables from over-merged constants."""
    catalog = inputs.catalog(spark, data_dir)
    return catalog_health.profile_slots(_match_distinct_lines(spark, data_dir), catalog)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the catalog covers each log source."""
    return catalog_health.compute_coverage_by_source(inputs.matches(spark, data_dir))


def template_review_sample(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the lowest-scoring raw messages of each template for manual review."""
    lowest_scoring = catalog_health.get_lowest_scoring_lines(
        _match_distinct_lines(spark, data_dir), count
    )
    sample = catalog_health.with_raw_value(
        lowest_scoring, inputs.records(spark, data_dir)
    )
    return sample.select("template_id", "rank", "seq", "score", "value")


def template_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each template was first and last seen, to identify newly active and retired ones."""
    catalog = inputs.catalog(spark, data_dir)
    return catalog_health.compute_template_lifetimes(
        inputs.matches(spark, data_dir), catalog
    )


def approx_nearest_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar template of any length for each distinct unmatched line."""
    catalog = inputs.catalog(spark, data_dir)
    unmatched = _match_distinct_lines(spark, data_dir).filter("template_id IS NULL")
    return find_nearest_templates(unmatched.drop("template_id", "score"), catalog)


def upsert_template_catalog(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert the shard exports into the catalog copy stored in ``catalog`` and return all entries."""
    store = CatalogStore(
        spark, f"{output_folder or create_scratch_folder(spark)}/catalog"
    )
    store.initialize(inputs.catalog(spark, data_dir))
    store.absorb(inputs.load_exports(spark, data_dir))
    return store.entries()


def rebuild_catalog_from_exports(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export each file's clusters, merge them into a new catalog, and match the logs against it."""
    folder = output_folder or create_scratch_folder(spark)
    result_path = f"{create_scratch_folder(spark)}/result"
    with scratch_scope():
        lines = export_clusters(
            inputs.lines(spark, data_dir, batched=True), f"{folder}/exports"
        )
        catalog = merge_exports(
            spark, f"{folder}/exports", f"{folder}/known_templates.parquet"
        )
        return publish_table(with_matched_lines(catalog, lines), result_path)
