"""Map-side nearest-template search over a small catalog, by Jaccard similarity."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logstencil.functions.text import WILDCARD


def nearest_by_jaccard(templates: Sequence[dict]) -> Column:
    """Return the nearest ``template_id`` and Jaccard ``similarity`` for ``log_type, masked_line``.

    ``templates`` must not be empty. Shared tokens are counted with an inverted index, so
    line-template pairs are never materialized as rows. Ties go to the lowest id.
    """
    sorted_templates = sorted(templates, key=lambda template: template["template_id"])
    template_ids = np.array([template["template_id"] for template in sorted_templates])
    token_sets = [set(template["tokens"]) - {WILDCARD} for template in sorted_templates]
    set_sizes = np.array(list(map(len, token_sets)))
    inverted_index = defaultdict(list)
    for template_index, (template, tokens) in enumerate(
        zip(sorted_templates, token_sets)
    ):
        for token in tokens:
            inverted_index[template["log_type"], token].append(template_index)
    packed_postings = {
        key: np.array(indices, np.int32).tobytes()
        for key, indices in inverted_index.items()
    }

    def find_nearest(log_type: str, line: str) -> dict:
        tokens = set(line.split(" ")) - {WILDCARD}
        postings = b"".join(
            packed_postings.get((log_type, token), b"") for token in tokens
        )
        intersection_sizes = np.bincount(
            np.frombuffer(postings, np.int32), minlength=len(template_ids)
        )
        similarities = intersection_sizes / np.maximum(
            set_sizes + len(tokens) - intersection_sizes, 1
        )
        best_index = similarities.argmax()
        return {
            "template_id": template_ids[best_index],
            "similarity": similarities[best_index],
        }

    @arrow_udf("STRUCT<template_id BIGINT, similarity DOUBLE>")
    def nearest_template(log_types: pa.Array, lines: pa.Array) -> pa.Array:
        result_type = pa.struct({"template_id": pa.int64(), "similarity": pa.float64()})
        return pa.array(
            map(find_nearest, log_types.to_pylist(), lines.to_pylist()), result_type
        )

    return nearest_template("log_type", "masked_line")
