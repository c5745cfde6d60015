import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, raise_error, regexp_count

from logstencil.functions import masks
from logstencil.functions.batch_masks import mask_ascii_line
from logstencil.functions.regex import to_jvm_regex
from logstencil.learning.mask_rules import propose_rules
from logstencil.operators.lines import mask_and_tokenize
from logstencil.operators.user_masks import count_rule_hits
from logstencil.plans import masking
from logstencil.runtime.literals import create_literal_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.odd_rows import SERVICE, TRACE_IDS
from tests.support.store import Store

PRESETS = {
    "envoy": masks.GATEWAY_MASKS,
    "service": masks.SERVICE_MASKS,
    "terminal": masks.TERMINAL_MASKS,
    "generic": masks.GENERIC_MASKS,
}
SHORTHAND_CLASS_PATTERNS = [r"\w+", r"\W", r"\s+", r"[^\w\s]", r"[\d.]+", r"\\b"]
ANCHOR_AND_FLAG_PATTERNS = [r"\b", r"\B.", r"\S$", r"\D\Z", r"(?m)^.", r"(?i)É"]
LEADING_BOUNDARY_PATTERNS = (
    r"\b\d{2,} \b\d{1} \b\d+? \b[a-z]{0,2}1 \b[a-z]+|7 \b[0-z]+".split()
)
LEADING_BOUNDARY_PATTERNS += (
    r"\b255\b \ba \b_|7 \bam? \b25{2} \b1*2 \b25+ \b1\.2 \ba(?<=a)m".split()
)
MESSAGES_SCHEMA = "log_type STRING, value STRING"
RULES_SCHEMA = "rule_id BIGINT, log_type STRING, pattern STRING, replacement STRING"


def mask_texts(spark, texts, rules) -> list[str]:
    df = create_literal_df(spark, [(text,) for text in texts], "text STRING")
    return [row[0] for row in to_tuples(df.select(masks.mask(col("text"), rules)))]


def make_fuzz_strings(count: int) -> list[str]:
    """Generate random strings with adjacent numbers, IP addresses and IDs."""
    fragments = [
        *"0127..::--  _am[;\n\r\x1b\x1c",
        "١",
        "²",
        "é",
        "\u0301",
        "\U0001d400",
        "\U0001d7cf",
    ]
    fragments += [
        "1.2.3.4",
        "255",
        TRACE_IDS[0],
        TRACE_IDS[0].upper(),
        "‿",
        "\u200d",
        "Ⅷ",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize(
    ("preset", "text", "expected"),
    [
        (
            "envoy",
            "10.0.0.1:80 10.0.0.2 HTTP/1.1 12ms",
            "<ADDR> <IP> HTTP/<NUM>.<NUM> 12ms",
        ),
        (
            "service",
            "[40m\x1b[32minfo\x1b[39m: 10.0.0.1",
            "info: <NUM>.<NUM>.<NUM>.<NUM>",
        ),
        ("service", "[main] shard_7", "ain] shard_7"),
        ("terminal", "[40m\x1b[32minfo\x1b[39m: 10.0.0.1", "[<TIME>minfo: <IP>"),
        ("generic", "shard_7 at 10.0.0.1", "shard_<NUM> at <IP>"),
    ],
)
def test_presets_on_known_messages(spark, preset, text, expected):
    assert mask_texts(spark, [text], PRESETS[preset]) == [expected]


@pytest.mark.parametrize("preset", PRESETS)
def test_presets_match_python_on_fuzzed_text(spark, preset):
    texts = make_fuzz_strings(5000)
    expected = [
        brute_force.mask(text, brute_force.MASK_PRESETS[preset]) for text in texts
    ]
    assert mask_texts(spark, texts, PRESETS[preset]) == expected


@pytest.mark.parametrize(
    "pattern",
    SHORTHAND_CLASS_PATTERNS + ANCHOR_AND_FLAG_PATTERNS + LEADING_BOUNDARY_PATTERNS,
)
def test_patterns_follow_python_regex_semantics(spark, pattern):
    texts = make_fuzz_strings(1000)
    assert mask_texts(spark, texts, [(pattern, "@")]) == [
        re.sub(pattern, "@", text) for text in texts
    ]


@pytest.mark.parametrize("keep_blank", [False, True])
def test_batched_masking_matches_brute_force(spark, keep_blank):
    boundary_texts = [
        f"{c}1{c}{c}1.2.3.4:5{c}{TRACE_IDS[0]}{c}[1m{c}" for c in map(chr, range(256))
    ]
    rows = [
        (log_type, text)
        for text in make_fuzz_strings(5000) + boundary_texts
        for log_type in masks.MASKS_BY_TYPE
    ]
    df = create_literal_df(spark, rows, "log_type STRING, value STRING")
    expected = [
        (
            log_type,
            text,
            " ".join(
                brute_force.mask(text, brute_force.MASK_PRESETS[log_type]).split()
            ),
        )
        for log_type, text in rows
    ]
    assert_same_rows(
        mask_and_tokenize(df, keep_blank=keep_blank, batched=True).drop(
            "tokens", "n_tokens"
        ),
        [row for row in expected if keep_blank or row[2]],
    )
    assert_same_rows(
        df.select("*", mask_ascii_line(col("value"), col("log_type"))),
        [
            (log_type, text, line if text.isascii() else None)
            for log_type, text, line in expected
        ],
    )


def test_batched_masking_matches_jvm_on_edge_cases(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    values_expr = "explode(array('a 1', NULL, CAST(X'3120FF2032' AS STRING))) AS value"
    df = spark.range(1).selectExpr("'service' AS log_type", values_expr)
    masked_dfs = (
        mask_and_tokenize(df, keep_blank=True, batched=batched)
        for batched in (True, False)
    )
    assert_same_rows(
        *(masked_df.select(F.hex("masked_line")) for masked_df in masked_dfs)
    )
    with pytest.raises(SparkRuntimeException, match="audit"):
        mask_and_tokenize(
            df.withColumn("log_type", lit("audit")), batched=True
        ).collect()


def test_whitespace_class_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x3100)]
    df = create_literal_df(
        spark, [(character,) for character in characters], "text STRING"
    )
    whitespace_df = df.filter(col("text").rlike(to_jvm_regex(r"\s")))
    assert_same_rows(
        whitespace_df, [(character,) for character in characters if character.isspace()]
    )


def test_unknown_log_type_raises(spark):
    with pytest.raises(ValueError, match="audit"):
        masks.get_mask_rules("audit")
    with pytest.raises(SparkRuntimeException, match="audit"):
        spark.range(1).select(masks.mask_by_type(lit("text"), lit("audit"))).collect()


def test_user_rules_mask_logs_and_count_hits(spark, store):
    rules = store.rows("mask_rules")
    hits = {rule.rule_id: [] for rule in rules}
    expected = []
    for message in store.messages:
        text = message.value
        for rule in rules:
            if rule.log_type == message.log_type:
                hits[rule.rule_id].append(len(re.findall(rule.pattern, text)))
                text = brute_force.mask(text, [(rule.pattern, rule.replacement)])
        expected.append((message.seq, message.log_type, text))
    assert_same_rows(masking.mask_logs(spark, store.path), expected)
    assert_same_rows(
        masking.mask_rule_hits(spark, store.path),
        [
            (
                r.rule_id,
                r.log_type,
                sum(map(bool, hits[r.rule_id])),
                sum(hits[r.rule_id]),
            )
            for r in rules
        ],
    )


def test_jvm_regex_matches_leading_literal_before_word_boundary():
    assert to_jvm_regex(r"\bGET /").startswith(to_jvm_regex("GET"))


def test_hit_counting_avoids_second_regex_search(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_count", lambda *_: raise_error("searched twice").cast("int")
    )
    messages = create_literal_df(
        spark, [("service", "größe 1 of 22"), ("envoy", "3")], MESSAGES_SCHEMA
    )
    rules = create_literal_df(
        spark, [(1, "service", r"\d+", "#"), (2, "service", " #$", "")], RULES_SCHEMA
    )
    assert_same_rows(
        count_rule_hits(messages, rules), [(1, "service", 1, 2), (2, "service", 1, 1)]
    )


@pytest.mark.parametrize("replacement", ["", "$1\\", "\x01", "\U0001d400"])
def test_hit_counts_match_per_rule_regexp_count_on_edge_cases(spark, replacement):
    # The control characters and invalid UTF-8 bytes are synthetic test data.
    texts = [*make_fuzz_strings(500), None, "", "\x01", "1\x01a\x00", "1 1", "1 1"]
    rows = [
        (log_type, text) for text in texts for log_type in ("service", "envoy", None)
    ]
    invalid_utf8_df = spark.range(1).selectExpr(
        "'service'", "CAST(X'3120FF2032E2' AS STRING)"
    )
    messages = create_literal_df(spark, rows, MESSAGES_SCHEMA).union(invalid_utf8_df)
    steps = [
        (r"\d+", replacement),
        ("x*", ""),
        ("a", "a"),
        (r"\?", "?"),
        (r"\w", "w"),
        (".", ""),
    ]
    rules = [(-1, "unused", ".", "")]
    expected = [(-1, "unused", 0, 0)]
    for rule_id, step in enumerate(steps):
        rule_input = masks.mask(col("value"), steps[:rule_id])
        match_count = regexp_count(rule_input, lit(to_jvm_regex(step[0])))
        hits = messages.filter("log_type = 'service'").agg(
            count_if(match_count > 0), F.sum(match_count)
        )
        rules.append((rule_id, "service", *step))
        expected.append((rule_id, "service", *hits.first()))
    assert_same_rows(
        count_rule_hits(messages, create_literal_df(spark, rules, RULES_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("log_types", ["abcd", "abcde"])
def test_hit_counts_with_many_rules_and_log_types(spark, log_types):
    steps = [
        (log_type, f"^{n}$", str(n + 1)) for log_type in log_types for n in range(32)
    ]
    rules = [(rule_id, *step) for rule_id, step in enumerate(steps)]
    messages = create_literal_df(
        spark, [(log_type, "0") for log_type in log_types], MESSAGES_SCHEMA
    )
    assert_same_rows(
        count_rule_hits(
            messages.repartition(1), create_literal_df(spark, rules, RULES_SCHEMA)
        ),
        [(rule_id, log_type, 1, 1) for rule_id, log_type, *_ in rules],
    )


@pytest.mark.parametrize("log_type", ["service", "unused"])
def test_invalid_pattern_fails_fast(spark, tmp_path, log_type):
    store = Store.create(tmp_path, mask_rules=[(7, log_type, "(open", "")])
    with pytest.raises(ValueError, match="rule 7"):
        masking.mask_logs(spark, store.path)


def test_handles_very_long_rule_list(spark, tmp_path):
    num_rules = 500
    store = Store.create(
        tmp_path,
        mask_rules=[
            (step, "service", f"^{step}$", str(step + 1)) for step in range(num_rules)
        ],
        log_records=[(1, "site1", "a.csv", None, None, None, SERVICE, "0")],
    )
    assert_same_rows(
        masking.mask_logs(spark, store.path), [(1, "service", str(num_rules))]
    )
    expected_hits = [(step, "service", 1, 1) for step in range(num_rules)]
    assert_same_rows(masking.mask_rule_hits(spark, store.path), expected_hits)


def test_learned_rules_report_correct_distinct_line_counts(spark, store):
    lines_by_type = brute_force.group_by_key(store.lines, lambda line: line.log_type)
    lines_by_type = {
        log_type: {" ".join(line.tokens) for line in lines}
        for log_type, lines in lines_by_type.items()
    }
    for rule in (
        masking.learn_mask_rules(spark, store.path).orderBy("rule_id").collect()
    ):
        before = lines_by_type[rule.log_type]
        after = {
            brute_force.mask(line, [(rule.pattern, rule.replacement)])
            for line in before
        }
        assert (rule.distinct_lines_before, rule.distinct_lines_after) == (
            len(before),
            len(after),
        )
        assert re.fullmatch(rule.pattern, rule.example)
        lines_by_type[rule.log_type] = after


def test_learned_rules_compress_held_out_logs(spark, sample, tmp_path):
    records = [tuple(vars(record).values()) for record in sample.rows("log_records")]
    train_store = Store.create(
        tmp_path,
        log_records=records[: len(records) // 2],
        known_templates=[
            tuple(vars(template).values())
            for template in sample.rows("known_templates")
        ],
    )
    learned_rules = (
        masking.learn_mask_rules(spark, train_store.path).orderBy("rule_id").collect()
    )
    rules_by_type = brute_force.group_by_key(learned_rules, lambda rule: rule.log_type)
    held_out_lines = {
        (line.log_type, " ".join(line.tokens))
        for line in sample.lines[len(train_store.lines) :]
    }
    masked_lines = {
        brute_force.mask(line, [(r.pattern, r.replacement) for r in rules_by_type[t]])
        for t, line in held_out_lines
    }
    assert len(masked_lines) < 0.75 * len(held_out_lines)


def test_proposes_every_rule_with_enough_distinct_values(spark):
    counts = {unit: 9 + index for index, unit in enumerate("ghijklmnopqrs")}
    rows = [
        ("service", f"{n}{unit}", 1)
        for unit, count in counts.items()
        for n in range(count)
    ]
    slots = create_literal_df(
        spark, rows, "log_type STRING, slot_value STRING, lines BIGINT"
    )
    assert_same_rows(
        propose_rules(slots).select("rule_id", "replacement"),
        enumerate((f"<NUM>{unit}" for unit in "srqponmlkjih"), 1),
    )
