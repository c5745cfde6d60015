"""Helpers for inspecting Spark query execution metrics."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def get_max_operator_output_rows(collected_df: DataFrame) -> int:
    """Return the largest output row count of any operator in the executed plan.

    The DataFrame must already have been collected.
    """
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts rows read across all later scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
