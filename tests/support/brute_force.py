"""Brute-force reference implementations that share no code with the library."""

import csv
import io
import math
import re
from collections import defaultdict
from fractions import Fraction
from types import SimpleNamespace

WILDCARD = "<*>"
# Each preset is a list of (pattern, replacement) rules, applied in order.
MASK_PRESETS = {
    "envoy": [
        (r"\b[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b", "<TID>"),
        (r"\b\d{1,3}(\.\d{1,3}){3}:\d+\b", "<ADDR>"),
        (r"\b\d{1,3}(\.\d{1,3}){3}\b", "<IP>"),
        (r"\b\d+\b", "<NUM>"),
    ],
    "service": [
        (r"\x1b?\[[0-9;]*m", ""),
        (r"\b[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b", "<TID>"),
        (r"\b\d+\b", "<NUM>"),
    ],
    "terminal": [
        (r"\x1b\[[\d;]*[a-zA-Z]", ""),
        (r"\[\d{2,3}m", "[<TIME>m"),
        (r"\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b", "<UUID>"),
        (r"\b\d{1,3}(\.\d{1,3}){3}\b", "<IP>"),
        (r"\b\d+\b", "<NUM>"),
    ],
    "generic": [(r"\b\d{1,3}(\.\d{1,3}){3}\b", "<IP>"), (r"\d+", "<NUM>")],
}
CSV_FIELDS = ("log_id", "timestamp", "cmdb_id", "log_name", "value")


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mask(text: str, rules) -> str:
    for pattern, replacement in rules:
        text = re.sub(pattern, replacement.replace("\\", r"\\"), text)
    return text


def messages(records) -> list:
    """Return non-null records of a known log type, adding ``log_type`` and masked ``tokens``."""
    classified = []
    for record in records:
        for log_type, suffix in (
            ("envoy", "envoy_gateway"),
            ("service", "service_application"),
        ):
            if record.value is not None and (record.log_name or "").endswith(suffix):
                tokens = mask(record.value, MASK_PRESETS[log_type]).split()
                classified.append(
                    SimpleNamespace(**vars(record), log_type=log_type, tokens=tokens)
                )
    return classified


def route(tokens: list[str], levels: int) -> list[str]:
    if not tokens or not levels:
        return []
    variable_pattern = r"\d" if re.search(r"\d", tokens[0] + tokens[-1]) else r"\W"
    is_variable = [
        bool(re.search(variable_pattern, token)) for token in (tokens[0], tokens[-1])
    ]
    if is_variable == [True, False]:
        return [tokens[-1], *route(tokens[:-1], levels - 1)]
    return [WILDCARD if all(is_variable) else tokens[0], *route(tokens[1:], levels - 1)]


def score(tokens, template) -> float:
    matches = [
        token == expected
        for token, expected in zip(tokens, template, strict=True)
        if expected != WILDCARD
    ]
    return sum(matches) / len(matches) if matches else float(tokens == template)


def build_template(token_lists) -> list[str]:
    return [
        column[0] if len(set(column)) == 1 else WILDCARD for column in zip(*token_lists)
    ]


class Cluster:
    """A cluster of log lines, or a catalog entry of merged templates."""

    def __init__(self, first_member, st: float = 0.5, path: tuple = ()) -> None:
        self.members = [first_member]
        self.tokens = first_member.tokens
        self.st, self.path, self.eta = st, path, 0
        self.seq = first_member.seq
        self.log_type = getattr(first_member, "log_type", None)

    def take(self, member) -> None:
        self.members.append(member)
        self.eta += sum(
            token != expected for token, expected in zip(member.tokens, self.tokens)
        )
        self.tokens = build_template([self.tokens, member.tokens])

    def adapt(self) -> None:
        n_tokens = len(self.tokens)
        n_numeric = sum(token.isdecimal() for token in self.members[0].tokens)
        increment = 0.5 * math.log(self.eta + 1) / math.log(max(2, n_numeric + 1))
        self.st = min(1.0, 0.5 * (n_tokens - n_numeric) / n_tokens + increment)

    @property
    def template(self) -> str:
        return " ".join(self.tokens)

    @property
    def line_count(self) -> int:
        return sum(getattr(member, "line_count", 1) for member in self.members)

    def row(self) -> tuple:
        return self.log_type, self.seq, self.template, self.line_count


def _get_tree_key(line) -> tuple:
    return getattr(line, "log_type", None), len(line.tokens)


def find_matching_cluster(
    line, keys: list[str], paths: set, leaves: dict
) -> Cluster | None:
    """Return the best matching cluster, if any. The parse tree is stored as a set of paths."""
    path = _get_tree_key(line)
    for key in keys:
        path += (key if (*path, key) in paths else WILDCARD,)
    candidates = [
        (score(line.tokens, group.tokens), group.tokens.count(WILDCARD), -index, group)
        for index, group in enumerate(leaves[path])
    ]
    matches = [
        candidate
        for candidate in candidates
        if candidate[0] >= candidate[3].st - 1e-9 and candidate[:2] != (0, 0)
    ]
    return max(matches)[3] if matches else None


def cluster(lines, depth=5, children=100, st=0.5, adaptive=False) -> list[Cluster]:
    """Cluster the lines in a single pass, in input order."""
    groups = []
    paths = set()
    leaves = defaultdict(list)
    for line in lines:
        keys = route(line.tokens, depth - 3)
        if group := find_matching_cluster(line, keys, paths, leaves):
            group.take(line)
        else:
            path = _get_tree_key(line)
            for key in keys:
                n_literal_children = sum(
                    node[:-1] == path and node[-1] != WILDCARD for node in paths
                )
                path += (
                    (
                        key
                        if (*path, key) in paths or n_literal_children < children - 1
                        else WILDCARD
                    ),
                )
                paths.add(path)
            group = Cluster(line, st, path)
            groups.append(group)
            leaves[path].append(group)
        if adaptive:
            group.adapt()
    return groups


def cluster_per_shard(lines, shard_key, **settings) -> list[Cluster]:
    """Cluster each shard independently and sort the clusters by their first member's ``seq``."""
    shards = group_by_key(lines, shard_key).values()
    groups = [
        group for shard_lines in shards for group in cluster(shard_lines, **settings)
    ]
    return sorted(groups, key=lambda group: group.seq)


def merge_templates(rows, entries=()) -> list[Cluster]:
    entries = list(entries)
    entries_by_tree = group_by_key(entries, _get_tree_key)
    for row in rows:
        candidates = entries_by_tree[_get_tree_key(row)]
        best_match = max(
            candidates, key=lambda entry: score(row.tokens, entry.tokens), default=None
        )
        if best_match and score(row.tokens, best_match.tokens) >= row.st:
            best_match.take(row)
        else:
            entries.append(Cluster(row))
            candidates.append(entries[-1])
    return entries


def tokenize_rows(rows, column: str = "template", rules=()) -> list:
    """Mask and split ``column`` into a ``tokens`` attribute, dropping rows with no tokens."""
    tokenized = [
        SimpleNamespace(**vars(row), tokens=mask(vars(row)[column], rules).split())
        for row in rows
    ]
    return [row for row in tokenized if row.tokens]


def find_unmatched_lines(lines, catalog) -> list:
    entries_by_tree = group_by_key(tokenize_rows(catalog), _get_tree_key)
    return [
        line
        for line in lines
        if not any(
            score(line.tokens, entry.tokens) >= entry.st
            for entry in entries_by_tree[_get_tree_key(line)]
        )
    ]


def round_ratio_half_up(numerator: int, denominator: int, decimals: int) -> float:
    if not denominator:
        return 0.0
    scaled = Fraction(numerator * 10**decimals, denominator)
    return math.floor(scaled + Fraction(1, 2)) / 10**decimals


def sweep_parameters(classified_messages, shard_key, depths, thresholds) -> list[tuple]:
    lines = [message for message in classified_messages if message.tokens]
    rows = []
    for depth in depths:
        for st in thresholds:
            entries = merge_templates(
                cluster_per_shard(lines, shard_key, depth=depth, st=st)
            )
            for log_type in ("envoy", "service"):
                type_entries = [
                    entry for entry in entries if entry.log_type == log_type
                ]
                n_messages = sum(
                    message.log_type == log_type for message in classified_messages
                )
                n_wildcards = sum(
                    entry.line_count * entry.tokens.count(WILDCARD)
                    for entry in type_entries
                )
                n_tokens = sum(
                    entry.line_count * len(entry.tokens) for entry in type_entries
                )
                ratios = round_ratio_half_up(
                    n_messages, len(type_entries), 1
                ), round_ratio_half_up(n_wildcards, n_tokens, 4)
                rows.append((log_type, depth, st, len(type_entries), *ratios))
    return rows


def parse_csv_rows(text: str) -> list[list[str]]:
    """Parse the CSV rows after the header, preserving line breaks in quoted fields."""
    return [row for row in list(csv.reader(io.StringIO(text, newline="")))[1:] if row]


def _to_records(rows_by_file: dict) -> list:
    rows = [
        (path, row)
        for path, rows in rows_by_file.items()
        if path.lower().endswith(".csv")
        for row in rows
    ]
    return [
        SimpleNamespace(seq=seq, file_path=path, **dict(zip(CSV_FIELDS, row)))
        for seq, (path, row) in enumerate(rows)
        if len(row) >= 5 and row[4] is not None
    ]


def parse_multiline_records(texts: dict[str, str]) -> list:
    return _to_records({path: parse_csv_rows(text) for path, text in texts.items()})


def parse_single_line_records(texts: dict[str, str]) -> list:
    def parse_fields(line: str) -> list:
        # Escape carriage returns: they are data here, but csv.reader treats them as line endings.
        parsed = next(csv.reader([line.replace("\r", "\uffff")]), [])
        return [field.replace("\uffff", "\r") or None for field in parsed]

    return _to_records(
        {path: map(parse_fields, text.split("\n")[1:]) for path, text in texts.items()}
    )
