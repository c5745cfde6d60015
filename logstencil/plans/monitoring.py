"""Queries for trends and anomalies in logs matched against the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logstencil.operators import anomalies, trends
from logstencil.operators.subspace import score_windows
from logstencil.plans import inputs
from logstencil.runtime.scratch import materialize

DEPLOYMENTS = ("site1", "site2", "site3")


def non200_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway templates associated with non-200 responses."""
    catalog = inputs.catalog(spark, data_dir)
    return anomalies.count_non200_statuses(inputs.matches(spark, data_dir), catalog)


def rare_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the templates that account for at most 0.5% of their log type."""
    catalog = inputs.catalog(spark, data_dir)
    return anomalies.find_rare_templates(inputs.matches(spark, data_dir), catalog)


def template_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per template and hour."""
    return trends.count_by_hour(inputs.matches(spark, data_dir))


def template_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a template's frequency spikes or drops."""
    return trends.find_bursts(materialize(template_trend(spark, data_dir)))


def burst_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing deployment and instance for each upward burst."""
    return trends.attribute_bursts(inputs.matches(spark, data_dir))


def compare_environments(
    spark: SparkSession, data_dir: str, envs: Sequence[str] = DEPLOYMENTS
) -> DataFrame:
    """Compare each template's line counts across deployments."""
    catalog = inputs.catalog(spark, data_dir)
    return anomalies.count_lines_by_environment(
        inputs.matches(spark, data_dir), catalog, envs
    )


def instance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each instance's template distribution and that of its peers."""
    return anomalies.compute_peer_distances(inputs.matches(spark, data_dir))


def failed_trace_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service templates that co-occur with failed gateway requests, joined on trace id."""
    access_records = inputs.load_access_records(spark, data_dir)
    return anomalies.count_failed_trace_lines(
        inputs.matches(spark, data_dir), access_records
    )


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for the template distribution of each deployment and hour."""
    return score_windows(
        trends.count_by_hour(inputs.matches(spark, data_dir), by=["env"])
    )
