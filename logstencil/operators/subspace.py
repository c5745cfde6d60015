"""PCA anomaly detection: score each hour by its distance from the normal subspace.

This is the principal-component method of Xu et al., "Detecting Large-Scale System Problems by
Mining Console Logs". The hour-by-template count matrix is partitioned along its longer dimension.
Only a few values per element of the shorter dimension are collected and broadcast.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count_distinct,
    struct,
    xxhash64,
)

from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups

# Cell budget for a dense matrix. Up to 2,000 columns, a full basis fits and one pass is enough.
MATRIX_CELLS = 4_000_000
_OVERSAMPLING = 8
_PASSES_PER_WIDTH = 8
_CONVERGENCE_TOLERANCE = 1e-10
_NEGLIGIBLE_SCORE = 1e-6


class _CenteredSparseMatrix:
    """A materialized sparse count matrix that subtracts each template's mean on use.

    Rows are indexed by the values of ``row_key`` and columns (``axes``) by those of ``column_key``.
    """

    def __init__(
        self, cells: DataFrame, row_key: str, column_key: str, n_windows: int
    ) -> None:
        sparse_row = collect_list(struct(column_key, "line_count")).alias("cells")
        self.rows = materialize(cells.groupBy(row_key).agg(sparse_row))
        totals = (
            cells.groupBy(column_key).sum("line_count").toArrow().sort_by(column_key)
        )
        self.axes = totals[0].to_numpy()
        self._means = (
            totals[1].to_numpy() / n_windows if column_key == "template_id" else None
        )

    def dense_step(self, block_fn: Callable, operand: np.ndarray) -> Callable:
        """Build an executor-side function that applies ``block_fn(rows, operand)`` to centered blocks."""
        broadcast_state = self.rows.sparkSession.sparkContext.broadcast(
            (self.axes, self._means, operand)
        )
        block_size = max(1, MATRIX_CELLS // len(self.axes))

        def map_blocks(cells: pa.ListArray) -> Iterator[np.ndarray]:
            axes, means, local_operand = broadcast_state.value
            for start in range(0, len(cells), block_size):
                chunk = cells.slice(start, block_size)
                column_ids, counts = (
                    field.to_numpy() for field in chunk.flatten().flatten()
                )
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk.value_lengths().to_numpy()
                )
                dense = np.zeros((len(chunk), len(axes)))
                dense[row_indices, np.searchsorted(axes, column_ids)] = counts
                dense -= dense.mean(axis=1, keepdims=True) if means is None else means
                yield block_fn(dense, local_operand)

        return map_blocks

    def total(self, block_fn: Callable, operand: np.ndarray) -> np.ndarray:
        """Sum the block results of a :meth:`dense_step` in Spark. Each must have one row per axis."""
        map_blocks = self.dense_step(block_fn, operand)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                block for batch in batches for block in map_blocks(batch["cells"])
            )
            if np.ndim(partial_sum):
                yield pa.record_batch(
                    {"axis": np.arange(len(partial_sum)), "part": list(partial_sum)}
                )

        def merge_partial_sums(rows: Iterator[tuple]) -> list[tuple]:
            return [(sum(partial_sum for (partial_sum,) in rows),)]

        partial_sums = self.rows.select("cells").mapInArrow(
            sum_partition, "axis BIGINT, part ARRAY<DOUBLE>"
        )
        sums = map_sorted_groups(
            partial_sums, ["axis"], [], merge_partial_sums, "total ARRAY<DOUBLE>"
        ).toArrow()
        return np.stack(sums.sort_by("axis")["total"].to_numpy())


def _compute_principal_components(
    matrix: _CenteredSparseMatrix, n_components: int
) -> np.ndarray:
    """Compute the leading principal components by running subspace iteration to convergence.

    If convergence stalls, the number of basis vectors is doubled. Iteration always ends once the
    basis spans all columns.
    """
    n_columns = len(matrix.axes)
    rng = np.random.default_rng(0)
    basis_size = min(
        n_columns, max(n_components + _OVERSAMPLING, MATRIX_CELLS // n_columns)
    )
    product = rng.normal(size=(n_columns, basis_size))
    for iteration in count(1):
        basis = np.linalg.qr(product).Q
        product = matrix.total(lambda rows, vectors: rows.T @ (rows @ vectors), basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_vectors = eigenvectors[:, -n_components:]
        error = np.linalg.norm(
            product @ top_vectors - basis @ top_vectors * eigenvalues[-n_components:]
        )
        if (
            basis.shape[1] == n_columns
            or error <= _CONVERGENCE_TOLERANCE * eigenvalues[-1]
        ):
            return basis @ top_vectors
        if iteration % _PASSES_PER_WIDTH == 0:
            product = np.hstack([product, rng.normal(size=product.shape)])


def _squared_residuals(rows: np.ndarray, normal: np.ndarray) -> np.ndarray:
    return np.square(rows - rows @ normal @ normal.T)


def _score_rows(cells: DataFrame, n_windows: int, components: int) -> DataFrame:
    """Compute ``window, anomaly_score`` when there are more windows than templates."""
    matrix = _CenteredSparseMatrix(cells, "window", "template_id", n_windows)
    compute_residuals = matrix.dense_step(
        _squared_residuals, _compute_principal_components(matrix, components)
    )

    @arrow_udf("double")
    def anomaly_score(row_cells: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [block.sum(axis=1) for block in compute_residuals(row_cells)]
            )
        )

    return matrix.rows.select("window", anomaly_score("cells").alias("anomaly_score"))


def _score_transposed(cells: DataFrame, n_windows: int, components: int) -> DataFrame:
    """Compute ``window, anomaly_score`` from the transpose, which has the same best low-rank fit."""
    scores = []
    if n_windows:
        matrix = _CenteredSparseMatrix(cells, "template_id", "window", n_windows)
        totals = matrix.total(
            lambda rows, normal: _squared_residuals(rows, normal).sum(axis=0)[:, None],
            _compute_principal_components(matrix, components),
        )
        scores = list(zip(matrix.axes.tolist(), totals.ravel().tolist()))
    return create_literal_df(
        cells.sparkSession, scores, "window BIGINT, anomaly_score DOUBLE"
    )


def score_windows(hourly_counts: DataFrame, components: int = 3) -> DataFrame:
    """Score each environment and hour, given ``env, template_id, hour_start, line_count``.

    ``anomaly_score`` is the squared distance of the hour's centered count vector from the span of
    the leading principal components of all hours.
    """
    cells = materialize(
        hourly_counts.withColumn("window", xxhash64("env", "hour_start"))
    )
    n_windows, n_templates = cells.select(
        *map(count_distinct, ["window", "template_id"])
    ).first()
    scores = (_score_rows if n_windows > n_templates else _score_transposed)(
        cells, n_windows, components
    )
    windows = cells.groupBy("window", "env", "hour_start").agg(
        F.sum("line_count").alias("lines")
    )
    return windows.join(scores, "window").selectExpr(
        "env",
        "hour_start",
        "lines AS line_count",
        f"if(anomaly_score < {_NEGLIGIBLE_SCORE}, 0D, anomaly_score) AS anomaly_score",
    )
