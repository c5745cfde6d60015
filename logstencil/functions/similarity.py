"""Similarity metrics for comparing token arrays with templates."""

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, coalesce, lit, size, try_divide


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct tokens, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(0.0),
    )
