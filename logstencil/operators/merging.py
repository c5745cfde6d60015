"""Merge template tables by similarity.

Each template is merged into the most similar entry with the same token count, the oldest on ties,
if it matches at least the fraction ``st`` of that entry's constants. Otherwise it creates a new
entry. Routes are ignored.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from logstencil.folding.fold import fold_in_order
from logstencil.folding.rules import MergeRule
from logstencil.folding.single_pass import fold_bounded_groups
from logstencil.operators.lines import tokenize_templates, with_tokens

_ENTRY_COLUMN_RENAMES = {"text": "template", "row_count": "merged_rows"}


class MergeResult(NamedTuple):
    """The merged ``entries``, and ``members`` mapping each input ``seq`` to its entry's ``first_seq``."""

    entries: DataFrame
    members: DataFrame


def prepare_exports(exports: DataFrame) -> DataFrame:
    """Tokenise exported templates for a merge and drop those without tokens."""
    return tokenize_templates(exports).filter("n_tokens > 0")


def merge_in_order(
    templates: DataFrame,
    order: str = "seq",
    by: Sequence[str] = ("log_type",),
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Merge ``template, n_tokens, line_count, st`` rows, sorted by the unique numeric column ``order``.

    Returns the ``by`` columns with ``n_tokens, first_seq, template, line_count, merged_rows`` and
    ``took_rows``. ``resume_from`` holds entries from a previous merge. They are treated as older
    than all input rows, never merge with each other, and are returned with ``seeded`` set.
    """
    keys = ["n_tokens", *by]
    rows = _to_fold_rows(templates, keys, order)
    seeds = None
    if resume_from is not None:
        seeds = with_tokens(resume_from, "template").selectExpr(
            *keys,
            "first_seq",
            "template AS text",
            "line_count",
            "merged_rows AS row_count",
        )
    return fold_in_order(rows, keys, [MergeRule], seeds).clusters.withColumnsRenamed(
        _ENTRY_COLUMN_RENAMES
    )


def merge_with_members(templates: DataFrame, order: str = "seq") -> MergeResult:
    """Merge each log type as :func:`merge_in_order` does, and record each row's assigned entry."""
    keys = ["n_tokens", "log_type"]
    rows = _to_fold_rows(templates, keys, order).withColumn("labelled", lit(True))
    entries, labels, _ = fold_in_order(rows, keys, [MergeRule])
    return MergeResult(
        entries.withColumnsRenamed(_ENTRY_COLUMN_RENAMES),
        labels.select("seq", "first_seq"),
    )


def _to_fold_rows(templates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    return templates.selectExpr(
        *keys, f"{order} AS seq", "template AS text", "st", "line_count"
    )


def merge_until_converged(entries: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Repeatedly merge the output of :func:`merge_in_order` until no two entries can be combined.

    All entries with the same token count go to one task. They fit in memory because the merge
    that produced them already held them together.
    """
    keys = ["n_tokens", "log_type"]
    rows = entries.selectExpr(
        *keys,
        "first_seq AS seq",
        "template AS text",
        f"{float(threshold)}D AS st",
        "line_count",
        "merged_rows AS row_count",
    )
    converged = fold_bounded_groups(
        rows, keys, ["seq"], partial(MergeRule, settle_at=threshold)
    )
    return converged.withColumnsRenamed(_ENTRY_COLUMN_RENAMES)
