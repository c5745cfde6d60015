"""Read and write lists of ``count<TAB>text`` lines, sorted by descending count.

A list is a folder of UTF-8 part files that are globally sorted when read in file name order.
Text values are written verbatim, without quoting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first, expr

from logstencil.runtime.files import children, escape_glob
from logstencil.runtime.literals import create_literal_df


def write_ranked_list(
    counts: DataFrame,
    folder: str,
    text_col: str = "template",
    header: bool = False,
    per: Sequence[str] = (),
) -> None:
    """Write the ``line_count`` and ``text_col`` columns to ``folder``, which must not exist yet.

    If ``per`` is given, each non-empty group is written as a separate list in a ``column=value``
    partition. Sorting evaluates ``counts`` twice, so it should be cheap to compute or materialised.
    """
    error_expr = "raise_error('cannot list a text with a line feed')"
    validated_text = rf"if(contains({text_col}, '\n'), {error_expr}, {text_col})"
    rows = counts.selectExpr(
        *per, "line_count", rf"concat(line_count, '\t', {validated_text}) AS value"
    )
    if header:
        groups = (
            counts.select(*per).distinct()
            if per
            else counts.sparkSession.range(0, 1, 1, 1)
        )
        rows = rows.union(groups.selectExpr(*per, "NULL", rf"'count\t{text_col}'"))
    ranked = rows.orderBy(*per, desc_nulls_first("line_count"), "value").drop(
        "line_count"
    )
    ranked.write.partitionBy(*per).text(folder)


def parse_ranked_columns(text_col: str = "template") -> list[Column]:
    """Parse ``value`` into ``text_col`` and ``line_count``, which is null for the header row."""
    return [
        expr(rf"substr(value, instr(value, '\t') + 1) AS {text_col}"),
        expr(r"try_cast(substring_index(value, '\t', 1) AS BIGINT) AS line_count"),
    ]


def read_ranked_list(
    spark: SparkSession,
    folder: str,
    text_col: str = "template",
    per: Sequence[str] = (),
) -> DataFrame:
    """Read a list written by :func:`write_ranked_list`."""
    schema = ", ".join(f"{name} STRING" for name in ("value", *per))
    if per and not any("=" in name for name in children(spark, folder)):
        raw_lines = create_literal_df(spark, [], schema)
    else:
        raw_lines = spark.read.schema(schema).text(escape_glob(folder), lineSep="\n")
    return raw_lines.select(*per, *parse_ranked_columns(text_col)).filter(
        "line_count IS NOT NULL"
    )
