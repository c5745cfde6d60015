"""Small cases with hand-computed results, for queries that are otherwise compared with SQL.

All log lines are synthetic.
"""

from logstencil.plans import exports, gateway, mining, monitoring
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import GATEWAY, SERVICE, TRACE_IDS
from tests.support.store import Store

CATALOG = [(1, "service", "paid <TID>", 1, 1.0), (2, "service", "ping", 1, 1.0)]


def write_log_store(folder, messages: list[tuple], **tables: list[tuple]) -> str:
    """Write a store of log records and return its path.

    Each message is ``(log_name, value)`` or ``(log_name, value, host)``.
    """
    records = [
        (seq, "e", "f", None, None, *(host or [None]), log_name, value)
        for seq, (log_name, value, *host) in enumerate(messages)
    ]
    return Store.create(folder, log_records=records, **tables).path


def make_gateway_request(
    path: str, status: int = 200, trace_id: str = "-"
) -> tuple[str, str]:
    return GATEWAY, f'"GET {path} HTTP/1.1" {status} "{trace_id}" "fares.svc:8080"'


def test_extracts_access_fields_for_each_line_type(spark, tmp_path):
    messages = [
        make_gateway_request("/a?b=1", 503, TRACE_IDS[0]),
        (GATEWAY, '"- - -" 0 "10.0.0.7:5432" outbound|6543||db'),
        (GATEWAY, 'Warning "GET /a HTTP/2" 200'),
        (GATEWAY, f'"get /a HTTP/2" 404 "{TRACE_IDS[1].upper()}" "10.0.0.7:80"'),
        (GATEWAY, None),
        (SERVICE, "ping"),
    ]
    assert_same_rows(
        gateway.extract_access_fields(spark, write_log_store(tmp_path, messages)),
        [
            (
                0,
                False,
                False,
                "GET",
                "/a?b=1",
                "HTTP/1.1",
                "503",
                TRACE_IDS[0],
                "fares.svc",
                "",
            ),
            (1, True, False, "", "", "", "", "", "", "10.0.0.7:6543"),
            (2, False, True, "", "", "", "", "", "", ""),
            (3, False, False, "", "", "", "404", "", "10.0.0.7", ""),
        ],
    )


def test_normalizes_paths_to_endpoints(spark, tmp_path):
    endpoints = {
        "/img/K9_X-1/logo.min.svg?v=/3": "img/<*>/svg",
        "/a//b/": "a/b",
        "/v.AB/end.": "AB/",
        "/Ab1": "Ab1",
        "//?q": "//",
    }
    store_path = write_log_store(
        tmp_path, [make_gateway_request(path) for path in endpoints] * 2
    )
    expected = [(path, endpoint, 2) for path, endpoint in endpoints.items()]
    assert_same_rows(gateway.normalize_paths(spark, store_path), expected)


def test_hundredth_child_key_overflows_to_wildcard(spark, tmp_path):
    keys = [first + second for first in "abcdefghij" for second in "abcdefghij"]
    lines = [f"{key} go on" for key in keys] + ["aa stop now", "jj go"]
    capped_df = mining.cap_route_fanout(
        spark, write_log_store(tmp_path, [(SERVICE, x) for x in lines])
    )
    assert_same_rows(
        capped_df.filter("seq >= 98").select("seq", "route", "overflowed"),
        [
            (98, ["ji", "go"], False),
            (99, ["<*>", "go"], True),
            (100, ["aa", "stop"], False),
            (101, ["jj", "go"], False),
        ],
    )


def test_instance_outliers_measure_distance_from_peers(spark, tmp_path):
    values_by_host = {
        "a-0": ["ping"] * 3 + ["odd"],
        "a-1": ["ping", "other"],
        "a-2": ["strange"] * 2,
    }
    messages = [
        (SERVICE, value, host)
        for host, values in values_by_host.items()
        for value in values
    ]
    messages += [(SERVICE, "ping"), (f"lone-{SERVICE}", "ping", "b-0")]
    store_path = write_log_store(tmp_path, messages, known_templates=CATALOG)
    assert_same_rows(
        monitoring.instance_outliers(spark, store_path).drop("log_name", "env"),
        [
            ("a-0", 4, 4, 0.5),
            ("a-1", 2, 6, 0.0),
            ("a-2", 2, 6, 2 / 3),
            ("b-0", 1, 0, None),
        ],
    )


def test_templates_in_failed_traces(spark, tmp_path):
    failed_id, successful_id, unknown_id = TRACE_IDS[:3]
    messages = [
        make_gateway_request("/", 200, failed_id),
        make_gateway_request("/", 500, failed_id),
        make_gateway_request("/", 302, successful_id),
    ]
    messages += [
        (SERVICE, f"paid {trace_id}")
        for trace_id in (failed_id, failed_id, successful_id, unknown_id)
    ]
    messages.append((SERVICE, f"moved from {successful_id} to {failed_id}"))
    store_path = write_log_store(tmp_path, messages, known_templates=CATALOG)
    assert_same_rows(
        monitoring.failed_trace_templates(spark, store_path),
        [(1, 3, 2, 1, 2 / 3), (None, 1, 0, 0, 0.0)],
    )


def test_finds_redundant_templates(spark, tmp_path):
    templates = [
        "a b c",
        "a  b c",
        "a <*> c",
        "a b <*>",
        "a <*> <*>",
        "<*> <*> <*>",
        "a b",
        "A b c",
    ]
    rows = [
        (seq, 0, "s", "service", text, 10, 0.5) for seq, text in enumerate(templates)
    ]
    store = Store.create(
        tmp_path, shard_templates=[*rows, (9, 0, "s", "envoy", "a b d", 1, 0.5)]
    )
    assert_same_rows(
        exports.redundant_templates(spark, store.path).drop("log_type"),
        [
            ("a b c", 20, 3, "a <*> c"),
            *((text, 10, 1, "a <*> <*>") for text in templates[2:4]),
        ],
    )
