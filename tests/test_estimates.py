"""Tests that compare sketches, samples and statistical scores with exact results."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from logstencil.functions.ratios import rounded_ratio
from logstencil.operators import profiling, subspace
from logstencil.operators.trends import find_bursts
from logstencil.plans import catalog, preparation
from logstencil.runtime.literals import create_literal_df
from tests.support import brute_force
from tests.support.brute_force import WILDCARD, CSV_FIELDS, group_by_key
from tests.support.compare import assert_same_rows, to_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, store):
    lines_by_log_name = group_by_key(store.lines, lambda line: line.log_name)
    estimates = to_tuples(preparation.approx_distinct_lines(spark, store.path))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(name, len(lines)) for name, lines in lines_by_log_name.items()],
    )
    for name, _, distinct_raw, distinct_masked in estimates:
        assert distinct_raw == pytest.approx(
            len({line.value for line in lines_by_log_name[name]}), rel=0.05
        )
        assert distinct_masked == pytest.approx(
            len({tuple(line.tokens) for line in lines_by_log_name[name]}), rel=0.05
        )


def assert_heavy_hitters_found(estimates: list[tuple], exact_counts: Counter) -> None:
    estimated_counts = {(log_type, line): count for log_type, line, count in estimates}
    totals = Counter(log_type for log_type, _ in exact_counts.elements())
    assert (
        len(estimated_counts) == len(estimates)
        and estimated_counts.keys() <= exact_counts.keys()
    )
    for key, count in exact_counts.items():
        total = totals[key[0]]
        if key in estimated_counts:
            assert count >= 0.004 * total
            assert abs(estimated_counts[key] - count) <= 0.001 * total
        else:
            assert count < 0.005 * total


def test_frequent_lines(spark, store):
    counts = Counter((line.log_type, " ".join(line.tokens)) for line in store.lines)
    assert_heavy_hitters_found(
        to_tuples(preparation.approx_frequent_lines(spark, store.path)), counts
    )


def test_frequent_lines_when_cardinality_exceeds_sketch_capacity(spark):
    line_expr = "CASE WHEN id % 200 = 0 THEN 'flood' WHEN id % 260 = 1 THEN 'almost' ELSE string(id) END"
    lines_df = spark.range(200_000).selectExpr(
        "'service' AS log_type", f"{line_expr} AS masked_line"
    )
    assert_heavy_hitters_found(
        to_tuples(profiling.find_heavy_hitters(lines_df)), Counter(to_tuples(lines_df))
    )


def test_length_quantiles(spark, store):
    expected = []
    non_null_records = [
        record for record in store.rows("log_records") if record.value is not None
    ]
    for name, records in group_by_key(
        non_null_records, lambda record: record.log_name
    ).items():
        lengths = sorted(len(record.value) for record in records)
        quantiles = [
            lengths[math.ceil(q * len(lengths) / 100) - 1] for q in (50, 90, 99, 100)
        ]
        expected.append((name, len(lengths), *quantiles))
    assert_same_rows(preparation.approx_length_quantiles(spark, store.path), expected)


def test_samples_are_deterministic_and_written_unchanged(spark, store, tmp_path):
    sampled_rows = to_tuples(
        preparation.sample_log_files(spark, store.path, output_folder=str(tmp_path))
    )
    records = {tuple(vars(record).values()) for record in store.rows("log_records")}
    counts_by_file = Counter(record[2] for record in records)
    assert set(sampled_rows) <= records
    assert Counter(row[2] for row in set(sampled_rows)) == {
        file: min(count, 200) for file, count in counts_by_file.items()
    }
    assert_same_rows(preparation.sample_log_files(spark, store.path), sampled_rows)
    parts = [part.read_bytes().decode() for part in tmp_path.glob("samples/*/part-*")]
    assert all(part.startswith(",".join(CSV_FIELDS) + "\n") for part in parts)
    written_rows = [row for part in parts for row in brute_force.parse_csv_rows(part)]
    assert_same_rows(
        written_rows, [[field or "" for field in row[3:]] for row in sampled_rows]
    )


def test_sampling_is_unbiased_across_file_halves(spark, sample):
    records_by_file = group_by_key(
        sample.rows("log_records"), lambda record: record.source_file
    )
    first_half_seqs = {
        record.seq
        for records in records_by_file.values()
        for record in records[: len(records) // 2]
    }
    in_first_half = [
        row[0] in first_half_seqs
        for row in to_tuples(preparation.sample_log_files(spark, sample.path))
    ]
    assert np.mean(in_first_half) == pytest.approx(0.5, abs=0.03)


def test_nearest_template_matches_exact_jaccard_search(spark, store):
    templates = store.rows("known_templates")
    template_tokens = {
        row.template_id: set(row.template.split()) - {WILDCARD} for row in templates
    }
    unmatched_groups = group_by_key(
        brute_force.find_unmatched_lines(store.lines, templates),
        lambda line: (line.log_type, *line.tokens),
    )
    expected = []
    for first_line, *_ in unmatched_groups.values():
        line_tokens = set(first_line.tokens) - {WILDCARD}
        similarities = [
            (
                len(line_tokens & template_tokens[row.template_id])
                / max(1, len(line_tokens | template_tokens[row.template_id])),
                -row.template_id,
            )
            for row in templates
            if row.log_type == first_line.log_type
        ]
        if similarities and max(similarities)[0] >= 0.4:
            expected.append(
                (first_line.seq, -max(similarities)[1], max(similarities)[0])
            )
    assert_same_rows(catalog.approx_nearest_template(spark, store.path), expected)


def test_large_catalog_returns_same_nearest_templates(spark, store, request):
    expected = to_tuples(catalog.approx_nearest_template(spark, store.path))
    request.getfixturevalue("large_catalog")
    assert_same_rows(catalog.approx_nearest_template(spark, store.path), expected)


@pytest.mark.parametrize("shape", [(40, 60), (60, 40)])
def test_anomaly_scores_match_svd_without_low_rank_structure(spark, monkeypatch, shape):
    monkeypatch.setattr(subspace, "MATRIX_CELLS", 100)
    monkeypatch.setattr(subspace, "_PASSES_PER_WIDTH", 2)
    count_matrix = np.random.default_rng(0).integers(1, 9, shape) + 10_000 * np.eye(
        *shape, dtype=int
    )
    rows = [
        ("e", template_id, hour, int(n))
        for (hour, template_id), n in np.ndenumerate(count_matrix)
    ]
    hourly_df = create_literal_df(
        spark, rows, "env STRING, template_id BIGINT, hour_start INT, line_count BIGINT"
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        count_matrix - count_matrix.mean(axis=0), full_matrices=False
    )
    scores = [row[3] for row in sorted(to_tuples(subspace.score_windows(hourly_df)))]
    assert scores == pytest.approx(
        np.square(left_vectors * singular_values)[:, 3:].sum(axis=1)
    )


def test_anomaly_scores_are_zero_for_up_to_four_hours(spark):
    rows = [
        ("e", template_id, hour, (template_id + 2) ** hour)
        for hour in range(4)
        for template_id in range(6)
    ]
    hourly_df = create_literal_df(
        spark, rows, "env STRING, template_id BIGINT, hour_start INT, line_count BIGINT"
    )
    assert [
        row.anomaly_score for row in subspace.score_windows(hourly_df).collect()
    ] == [0.0] * 4


@pytest.mark.parametrize(
    ("counts", "direction"),
    [
        ([5] * 7 + [8], "up"),
        ([5] * 7 + [7], None),
        ([5] * 7 + [2], "down"),
        ([10**12] * 7 + [10**12 + 3], "up"),
        ([10**12] * 7 + [10**12 + 2], None),
    ],
)
def test_burst_detection_is_exact_at_threshold(spark, counts, direction):
    rows = [
        (1, datetime(2030, 1, 1, hour, tzinfo=UTC), count)
        for hour, count in enumerate(counts)
    ]
    hourly_df = create_literal_df(
        spark, rows, "template_id BIGINT, hour_start TIMESTAMP, line_count BIGINT"
    )
    assert [row.direction for row in find_bursts(hourly_df).collect()] == [
        direction
    ] * bool(direction)


def test_rounded_ratio_rounds_half_up_exactly(spark):
    pairs = [
        (23, 20),
        (9, 4),
        (1, 0),
        (0, 3),
        (35 * 10**16 - 1, 10**18),
        (35 * 10**16, 10**18),
    ]
    ratios_df = create_literal_df(spark, pairs, "a BIGINT, b BIGINT").select(
        rounded_ratio("a", "b", 1)
    )
    assert [row[0] for row in ratios_df.collect()] == [1.2, 2.3, 0.0, 0.0, 0.3, 0.4]
