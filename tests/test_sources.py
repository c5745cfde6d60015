"""Tests for reading CSV and text files, both whole and across many input splits."""

import csv
import io
import logging
import random

import pytest
from logstencil.sources import multiline_csv
from logstencil.sources.multiline_csv import read_csv_files
from tests.support import brute_force
from tests.support.brute_force import CSV_FIELDS
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.odd_rows import HEADER
from tests.support.store import write_files


@pytest.fixture(params=["whole files", "many splits"])
def splits(request, set_conf, store) -> None:
    if request.param == "many splits":
        total_size = sum(map(len, store.file_texts("csv_lines").values()))
        set_conf("spark.sql.files.maxPartitionBytes", max(total_size // 60, 1))


def get_record_fields(record) -> tuple:
    return record.file_path, *(getattr(record, field) for field in CSV_FIELDS)


def make_fuzz_records(characters: str) -> list[str]:
    """Generate random records whose fields contain many CSV special characters."""
    rng, records = random.Random(0), []
    for _ in range(3000):
        row = [
            "".join(rng.choices(characters, k=rng.randrange(5)))
            for _ in range(rng.randint(4, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    return records


def test_parses_fuzzed_multiline_records(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    file_texts = {
        "a.csv": "\n".join([HEADER, *make_fuzz_records('a"",\\ \t#\x1b\r\n\n')])
    }
    root = write_files(tmp_path, file_texts)
    records_df = read_csv_files(spark, [f"{root}/a.csv"], root).drop("seq")
    assert_same_rows(
        records_df,
        map(get_record_fields, brute_force.parse_multiline_records(file_texts)),
    )


def test_unclosed_quote_does_not_consume_rest_of_file(spark, tmp_path):
    root = write_files(
        tmp_path, {"a.csv": f'{HEADER}\n1,2,3,4,"cut short\n1,2,3,4,next\n'}
    )
    assert_same_rows(
        read_csv_files(spark, [f"{root}/a.csv"]).select("value"),
        [("cut short",), ("next",)],
    )


def test_lines_between_stray_quotes_are_not_merged_above_max_record_size(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(multiline_csv, "MAX_RECORD_BYTES", 30)
    values = ['"short\nspan"', '5" disk', "between", '3" disk']
    root = write_files(
        tmp_path, {"a.csv": HEADER + "".join(f"\n1,2,3,4,{x}" for x in values)}
    )
    values_df = read_csv_files(spark, [f"{root}/a.csv"], root).select("value")
    assert_same_rows(values_df, [(value.strip('"'),) for value in values])
    assert "3 lines after a stray quote in a.csv" in caplog.text


@pytest.mark.parametrize(("crlf", "end"), [(True, ""), (False, "\r")])
def test_strips_one_trailing_carriage_return_only_with_crlf_option(
    spark, tmp_path, crlf, end
):
    records = [
        HEADER,
        "1,2,3,4,plain",
        "",
        '1,2,3,4,"two\r\nlines\r"',
        "1,2,3,4,",
        "1,2,3,4,v\r",
    ]
    root = write_files(
        tmp_path, {"a.csv": "".join(f"{record}\r\n" for record in records)}
    )
    values_df = read_csv_files(spark, [f"{root}/a.csv"], crlf=crlf).select("value")
    assert_same_rows(
        values_df, [(f"plain{end}",), ("two\r\nlines\r",), (end,), (f"v\r{end}",)]
    )


def test_missing_files_are_skipped_and_logged(spark, tmp_path, caplog):
    root = write_files(tmp_path, {"a.csv": f"{HEADER}\n1,2,3,4,5\n"})
    with caplog.at_level(logging.WARNING):
        assert read_csv_files(spark, [f"{root}/gone.csv", f"{root}/a.csv"]).count() == 1
    assert "gone.csv" in caplog.text
