"""Edge-case test tables. All data, including the garbled text, is synthetic."""

import csv
import io
from random import Random

GATEWAY = "x-envoy_gateway"
SERVICE = "x-service_application"
HEADER = "log_id,timestamp,cmdb_id,log_name,value"
TRACE_IDS = [f"0000000{n}-aaaa-bbbb-cccc-0123456789ab" for n in range(6)]

_INLINE_SPACES = [" "] * 20 + ["  ", "\t", "\u00a0", "\u3000", "\x1f", "\x85", "\u2028"]
_SPACES = [*_INLINE_SPACES, "\n", "\r\n"]
_WORDS = [
    "open",
    "shut",
    "lock",
    "Lock",
    "gate",
    "ramp",
    "<*>",
    "7",
    "x9",
    "a:",
    "né",
    "[ok]",
]
_NUMERIC_EDGE_CASES = [
    "١٢٣",
    "１２",
    "²5",
    "e\u03015",
    "\U0001d4005",
    "\U0001f6a25",
    "\U0001d7cf",
    "pool_7",
]
_IP_LIKE_TOKENS = ["12ms", "1.5", "1.2.3.4", "1.2.3.4.5:80", "1234.5.6.7", "1.2.3.4:5x"]
_ANSI_LIKE_TOKENS = ["[main]", "[40m", "\x1b[1;32m", "\x1b[2K"]
_SYMBOLS = ["$1", "\\", '"', ",", "#", "\x01", "\u200b", "～", "<*>x"]
_TRACE_ID_TOKENS = [TRACE_IDS[1].upper(), f"x{TRACE_IDS[2]}", *TRACE_IDS]
_EDGE_CASE_TOKENS = (
    _NUMERIC_EDGE_CASES
    + _IP_LIKE_TOKENS
    + _ANSI_LIKE_TOKENS
    + _SYMBOLS
    + _TRACE_ID_TOKENS
)
_URL_PATHS = '/ // /?a=/B /a//b/ /AB_12/x.y.z /a./b /./. /v.AB /é/É /q"t /x?y?z'.split()
_UNTYPED_LOG_NAMES = [None, "", "other", f"{GATEWAY}.1", GATEWAY.upper()]
_LOG_NAMES = (
    [GATEWAY] * 14
    + [SERVICE] * 22
    + _UNTYPED_LOG_NAMES
    + [GATEWAY + SERVICE, SERVICE + GATEWAY]
)
_LOG_TYPES = ["service"] * 6 + ["envoy", "a/b c_1"]
_THRESHOLDS = [0.4, 0.5, 0.5, 0.6, 0.7, 1.0, 1.0] * 6 + [0.0, 1.5]
_CSV_FILE_NAMES = [
    "d-east/a.csv",
    "d-east/deep/b.CSV",
    "d-w est/100%+é [1].csv",
    "top.csv",
    "a.csv.tmp",
]
_MASK_RULES = [
    ("service", r"\b[a-z]{4}\b", "$0\\"),
    ("service", r"(?i)NÉ|\Bock", ""),
    ("envoy", r"(?P<verb>GET)\s+", "<V> "),
    ("service", r"\$0.$|^\W", "<EDGE>"),
    ("service", r"[^\w\s]\d*?", "~"),
    ("envoy", r"x*", "."),
    ("audit", r"\S+", "never"),
]


def _make_message(rng: Random, separators: list[str]) -> str:
    words = rng.choices(_WORDS, k=rng.choice([1, 2, 3, 4, 4, 4, 4, 4, 5, 6]))
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] = rng.choice(_EDGE_CASE_TOKENS)
    return "".join(word + rng.choice(separators) for word in words)[
        : rng.choice([-1, -1, None])
    ]


def _make_gateway_line(rng: Random) -> str:
    method = rng.choice(["GET", "POST", "get"])
    protocol = rng.choice(["HTTP/1.1", "HTTP/2"])
    status = rng.choice(["200", "200", "200", "204", "404", "503", "５０３", "20", "-"])
    trace_id = rng.choice([*TRACE_IDS[:5], TRACE_IDS[0].upper(), "-"])
    service = rng.choice(["a", "b", "c", "d", "é.x-y", "10.0.0.1", "-"])
    direction = rng.choice(["outbound|4000||db", "inbound|1||"])
    http = [
        f'"{method}',
        rng.choice(_URL_PATHS),
        f'{protocol}"',
        status,
        f'"{trace_id}"',
        f'"{service}:80"',
    ]
    tcp = ['"-', "-", '-"', "0", '"10.0.0.7:3306"', direction]
    notice = [rng.choice(["Warning", "INFO", "errors", " info"]), *http]
    return rng.choice(_SPACES).join(rng.choice([http, http, http, http, tcp, notice]))


def _make_record(rng: Random) -> tuple:
    log_name = rng.choice(_LOG_NAMES)
    value = (
        _make_gateway_line(rng)
        if "envoy" in (log_name or "")
        else _make_message(rng, _SPACES)
    )
    timestamp = str(
        1_700_000_000
        + rng.choice([rng.randrange(30 * 3600), 12 * 3600, 20 * 3600 + 2800])
    )
    edge_case_timestamps = [
        None,
        "",
        "-",
        f"{timestamp}000",
        f"{timestamp}\n",
        "１" * 10,
        "9999999999",
    ]
    return (
        rng.choice(["id1", "id2", " id ", "#3", None]),
        rng.choice([timestamp] * 25 + edge_case_timestamps),
        rng.choice(["a-0", "a-1", "b-10", "c", "d-1-2", "d-٣", "", None]),
        log_name,
        rng.choice(
            [value] * 30 + [None, "", " \t", "\x1b[0m", f"  {value}", "<*> <*>"]
        ),
    )


def _make_log_records(rng: Random) -> list[tuple]:
    envs = ["site1", "site1", "site2", "site3", "SITE1"]
    source_files = ["a/x.csv", "a/x.csv", "b=1%.csv", "007", ""]
    long_record = (
        "site1",
        "007",
        "id",
        None,
        "solo-1",
        f"y{SERVICE}",
        "long 1 " * 7000,
    )
    return [
        long_record,
        *(
            (rng.choice(envs), rng.choice(source_files), *_make_record(rng))
            for _ in range(1500)
        ),
    ]


def _make_csv_lines(rng: Random) -> list[tuple]:
    lines = [("north/header_only.csv", HEADER)]
    for file_name in _CSV_FILE_NAMES:
        buffer = io.StringIO()
        for _ in range(90):
            row = [*_make_record(rng), "extra", ""][
                : rng.choice([5] * 12 + [0, 1, 3, 4, 6, 7])
            ]
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            row = HEADER.split(",") if rng.random() < 0.02 else row
            # The continuation line of a multiline field has misplaced quotes when parsed alone.
            row = [
                field.replace('"', "'") if field and "\n" in field else field
                for field in row
            ]
            row[:2] = [field and field.strip("\n") for field in row[:2]]
            csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(row)
        lines += [
            (file_name, line) for line in (HEADER, *buffer.getvalue().split("\n")[:-1])
        ]
    return lines


def _make_plain_lines(rng: Random) -> list[tuple]:
    file_names = ["a.log", "sub/b c.log"]
    separators = [*_INLINE_SPACES, "\r"]
    lines = [
        (rng.choice(file_names), _make_message(rng, separators)) for _ in range(700)
    ]
    return lines + [("a.log", text) for text in ("", " \t", "1 2", "3 4", "1 4")]


def _make_template(rng: Random) -> tuple[str, str]:
    text = _make_message(rng, [" "] * 30 + ["  ", "\t", "\r", "\u00a0"])
    degenerate_templates = ["", " ", "<*>", "<*> <*>", "<*> <*> <*> <*>"]
    return rng.choice(_LOG_TYPES), rng.choice([text] * 25 + degenerate_templates)


def _make_shard_template_row(rng: Random) -> tuple:
    run_ts = rng.choice([100, 200, 300])
    line_count = rng.choice([1, 1, 5, 10**9])
    return run_ts, "shard", *_make_template(rng), line_count, rng.choice(_THRESHOLDS)


def _make_catalog(rng: Random) -> list[tuple]:
    templates = [
        (*_make_template(rng), 3, max(rng.choice(_THRESHOLDS), 0.6)) for _ in range(70)
    ]
    zero_threshold_template = ("service", "gate gate", 1, 0.0)
    request_template = ("envoy", '"GET <*> <*> <NUM> "<TID>" <*>', 1, 0.6)
    return [*templates, *templates[:3], zero_threshold_template, request_template]


def _make_labels(rng: Random, records: list[tuple]) -> list[tuple]:
    def make_label(value: str | None) -> str | None:
        return rng.choice([(value or "")[:2]] * 8 + ["other", None])

    return [
        (-999, "orphan"),
        *((row[0], make_label(row[-1])) for row in rng.choices(records, k=900)),
    ]


def _add_seq_and_shuffle(rng: Random, rows: list[tuple], start: int = 0) -> list[tuple]:
    """Prefix each row with a sequence number, leaving occasional large gaps, then shuffle."""
    seq, numbered_rows = start, []
    for row in rows:
        seq += rng.choice([1] * 60 + [7, 2**54 // len(rows)])
        numbered_rows.append((seq, *row))
    rng.shuffle(numbered_rows)
    return numbered_rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    records = _add_seq_and_shuffle(rng, _make_log_records(rng), start=-200)
    return {
        "log_records": records,
        "csv_lines": _add_seq_and_shuffle(rng, _make_csv_lines(rng)),
        "plain_lines": _add_seq_and_shuffle(rng, _make_plain_lines(rng), start=2**60),
        "shard_templates": _add_seq_and_shuffle(
            rng, [_make_shard_template_row(rng) for _ in range(600)]
        ),
        "known_templates": _add_seq_and_shuffle(rng, _make_catalog(rng)),
        "mask_rules": _add_seq_and_shuffle(rng, _MASK_RULES),
        "line_labels": _make_labels(rng, records),
    }


# Files that Spark's built-in CSV reader skips, misparses or fails on, with their expected values.
_RECORD_PREFIX = f"1,2,3,{SERVICE},"
EDGE_CASE_EXPORTS = {
    "_retry/.deep/a.csv": (
        f"{HEADER}\n{_RECORD_PREFIX}hidden folder\n",
        ["hidden folder"],
    ),
    "x/_b.CSV": (f"{HEADER}\n{_RECORD_PREFIX}underscore\n", ["underscore"]),
    ".d.csv": (f"{HEADER}\n{_RECORD_PREFIX}dot\n", ["dot"]),
    "_k=v/_e=f.csv": (f"{HEADER}\n{_RECORD_PREFIX}once\n", ["once"]),
    "wide.csv": (f"{HEADER}\n{_RECORD_PREFIX}wide{',x' * 300_000}\n", ["wide"]),
    "no_header.csv": (
        f"\n{_RECORD_PREFIX}first\n{_RECORD_PREFIX}second\n",
        ["first", "second"],
    ),
    "open.csv": (f'{HEADER}\n{_RECORD_PREFIX}""""\n{_RECORD_PREFIX}"\n', ['"']),
}
