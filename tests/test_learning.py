"""Tests for supervised learning from manually labelled lines."""

from collections import Counter
from math import comb

import pytest

from logstencil.plans import tuning
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, read_part_files, to_tuples
from tests.support.odd_rows import GATEWAY, SERVICE, make_edge_case_tables
from tests.support.store import Store


def get_unambiguous_labels(store) -> dict[int, str]:
    rows_by_seq = group_by_key(
        [row for row in store.rows("line_labels") if row.event_label is not None],
        lambda row: row.seq,
    )
    labels = {
        seq: {row.event_label for row in rows} for seq, rows in rows_by_seq.items()
    }
    return {
        line.seq: min(labels[line.seq])
        for line in store.lines
        if len(labels.get(line.seq, ())) == 1
    }


def count_same_key_pairs(keys) -> int:
    return sum(comb(count, 2) for count in Counter(keys).values())


def compute_pairwise_scores(assignments: list[tuple]) -> tuple[float, float, float]:
    """Return pairwise precision, recall and F1, given one (cluster, label) tuple per line."""
    predicted_pairs, actual_pairs = map(count_same_key_pairs, zip(*assignments))
    true_positives = count_same_key_pairs(assignments)
    return (
        true_positives / max(predicted_pairs, 1),
        true_positives / max(actual_pairs, 1),
        2 * true_positives / max(predicted_pairs + actual_pairs, 1),
    )


def test_learn_threshold(spark, store):
    labels, trials = get_unambiguous_labels(store), []
    for threshold in (0.3, 0.4, 0.5, 0.6, 0.7):
        clusters_by_type = group_by_key(
            brute_force.cluster(store.lines, st=threshold),
            lambda cluster: cluster.log_type,
        )
        for log_type, clusters in clusters_by_type.items():
            assignments = [
                (c.seq, labels[m.seq])
                for c in clusters
                for m in c.members
                if m.seq in labels
            ]
            if assignments:
                trials.append(
                    (
                        log_type,
                        threshold,
                        len(clusters),
                        *compute_pairwise_scores(assignments),
                    )
                )
    trials_per_type = group_by_key(trials, lambda row: row[0]).values()
    best_trials = [max(rows, key=lambda row: row[-1]) for rows in trials_per_type]
    expected = [(*row, row in best_trials) for row in trials]
    assert_same_rows(tuning.learn_threshold(spark, store.path), expected)


def test_predicts_training_label_for_every_line_from_tokens_only(spark, store):
    labels = get_unambiguous_labels(store)
    rows = to_tuples(tuning.learn_line_labels(spark, store.path))
    splits = {seq: "train" if seq % 5 else "holdout" for seq in labels}
    assert_same_rows(
        [row[:2] for row in rows],
        [(line.seq, splits.get(line.seq, "unreviewed")) for line in store.lines],
    )
    predictions = {seq: label for seq, _, label in rows}
    assert set(predictions.values()) <= {
        label for seq, label in labels.items() if seq % 5
    }
    for identical_lines in group_by_key(
        store.lines, lambda line: (line.log_type, *line.tokens)
    ).values():
        assert len({predictions[line.seq] for line in identical_lines}) == 1


def test_holdout_accuracy_is_at_least_first_token_baseline(spark, sample, tmp_path):
    labels = get_unambiguous_labels(sample)
    predictions = {
        seq: label
        for seq, _, label in to_tuples(
            tuning.learn_line_labels(spark, sample.path, str(tmp_path))
        )
    }
    baseline_groups = group_by_key(
        [line for line in sample.lines if line.seq in labels],
        lambda x: (x.log_type, len(x.tokens), x.tokens[0]),
    )
    baseline_predictions = {}
    for lines in baseline_groups.values():
        train_counts = Counter(labels[line.seq] for line in lines if line.seq % 5)
        baseline_predictions |= {
            line.seq: max(sorted(train_counts), key=train_counts.get, default=None)
            for line in lines
        }
    holdout_seqs = [seq for seq in labels if seq % 5 == 0]
    accuracy, baseline_accuracy = (
        sum(predicted[seq] == labels[seq] for seq in holdout_seqs) / len(holdout_seqs)
        for predicted in (predictions, baseline_predictions)
    )
    assert accuracy >= max(baseline_accuracy, 0.85)
    reported_metrics = read_part_files(tmp_path / "accuracy").splitlines()[1].split(",")
    assert list(map(float, reported_metrics)) == pytest.approx(
        [len(holdout_seqs), accuracy]
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd, tmp_path):
    tables = make_edge_case_tables()
    tables["line_labels"] = [
        (seq, label if seq % 5 else "changed") for seq, label in tables["line_labels"]
    ]
    before_df, after_df = (
        tuning.learn_line_labels(spark, store.path).drop("split")
        for store in (odd, Store.create(tmp_path, **tables))
    )
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize(("labels", "expected"), [([(1, "only")], "only"), ([], None)])
def test_log_type_without_training_data_falls_back_to_most_common_label(
    spark, tmp_path, labels, expected
):
    records = [
        (seq, "e", "f", None, None, None, name, "- -")
        for seq, name in ((1, SERVICE), (2, GATEWAY))
    ]
    store = Store.create(tmp_path, log_records=records, line_labels=labels)
    assert_same_rows(
        tuning.learn_line_labels(spark, store.path).drop("split"),
        [(1, expected), (2, expected)],
    )
