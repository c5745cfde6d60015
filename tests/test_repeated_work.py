"""Tests that a catalog rebuild runs each expensive step once without changing the results."""

import random
from functools import partial
from unittest.mock import patch

import pytest

from logstencil import MiningSettings
from logstencil.folding import single_pass
from logstencil.folding.rules import Cluster, LineRule
from logstencil.matching import tiles
from logstencil.operators import routing
from logstencil.operators.clustering import assign_lines
from logstencil.operators.lines import with_tokens
from logstencil.plans import catalog, inputs
from logstencil.runtime.literals import create_literal_df
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import SERVICE


def make_lines_df(spark, texts: list[str]):
    rows = [(seq, "service", text) for seq, text in enumerate(texts)]
    schema = "seq BIGINT, log_type STRING, masked_line STRING"
    return with_tokens(create_literal_df(spark, rows, schema))


@pytest.fixture
def scoring():
    """Spy on ``Cluster.score`` calls made in this process."""
    with patch.object(
        Cluster, "score", autospec=True, side_effect=Cluster.score
    ) as score_spy:
        yield score_spy


def test_rebuild_reads_each_record_once(spark, large_catalog, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records = spark.range(30).selectExpr(
        "id AS seq",
        "concat('part', id % 3) AS source_file",
        f"'{SERVICE}' AS log_name",
        "concat('took ', id) AS value",
    )
    monkeypatch.setattr(
        inputs, "records", lambda *_: records.mapInArrow(count_rows, records.schema)
    )
    assert_same_rows(
        catalog.rebuild_catalog_from_exports(spark, "unused"),
        [(0, "service", "took <NUM>", 30, 0.5, 3, 30)],
    )
    assert rows_read.value == 30


def test_duplicate_line_is_not_rescored_after_new_clusters_on_other_routes(scoring):
    texts = [
        text
        for n in range(50)
        for text in ("disk is full", f"{'x' * (n + 1)} signed in")
    ]
    rows = [
        (seq, text, text.split()[0], 0.0, 1, 1, False, False, 0, 0)
        for seq, text in enumerate(texts)
    ]
    result = list(
        single_pass._fold_rows([partial(LineRule, MiningSettings(depth=4))], iter(rows))
    )
    assert len({first_seq for _, first_seq, *_ in result}) == 51
    assert scoring.call_count == 1


def test_duplicate_line_is_rerouted_when_branch_is_added_for_its_key(spark):
    texts = ["1 b c 2", "a b c 2", "a b c 2", "a b c 2", "a x y z", "a b c 2"]
    clustering = assign_lines(make_lines_df(spark, texts), MiningSettings(depth=4))
    assert_same_rows(
        clustering.assignments.select("seq", "cluster_seq"),
        list(enumerate([0, 0, 0, 0, 4, 5])),
    )


def test_exact_match_skips_scoring_other_candidates(scoring):
    texts = [" ".join(f"{number:09b}") for number in range(512)]
    rows = [
        (is_line, *entry, 0.5)
        for is_line in (False, True)
        for entry in enumerate(texts)
    ]
    assert list(tiles._score_tile(True, iter(rows))) == [
        (n, n, 1.0, 0) for n in range(512)
    ]
    assert scoring.call_count == 0


def test_python_ascii_routing_matches_spark_routing(spark):
    rng = random.Random(0)
    chars = [chr(code) for code in range(128) if not chr(code).isspace()]
    vocabulary = ["<*>", *chars, *(f"a{char}" for char in chars), "1:"]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(2000)
    ]
    for line in routing.with_route(make_lines_df(spark, texts), 3).collect():
        assert routing.compute_ascii_route(line.tokens, 3) == line.route
    assert routing.compute_ascii_route([""], 3) == []
