from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from playloom.functions.json_text import is_json, parse_json_object
from playloom.functions.numbers import to_integer, to_number
from playloom.functions.ratios import clean_ratio, is_skip
from playloom.functions.times import (
    client_time_micros,
    utc_date,
    utc_hour,
    utc_month,
    utc_text,
)
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows

NAN = float("nan")
NOON = datetime(2026, 3, 8, 12, tzinfo=timezone.utc)


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, data_type, cases):
        df = create_small_table(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert_rows(df.withColumn("result", column_fn(col("value"))), cases)

    return assert_column_results


def test_to_number(check):
    valid = [("7", 7.0), (" -1.5 ", -1.5), ("+.5", 0.5), ("2.", 2.0), ("1E-2", 0.01)]
    invalid = [
        None,
        "",
        " ",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "1,204",
        "1d",
        "0x1p3",
        "1 2",
        "٣",
    ]
    check(to_number, "string", valid + [(text, None) for text in invalid])


def test_to_integer(check):
    valid = [("007", 7), ("+3", 3), (str(-(2**63)), -(2**63))]
    check(
        to_integer,
        "string",
        valid + [(text, None) for text in ["1.0", " 1", "1\n", "1e2", "", str(2**63)]],
    )


def test_parse_json_object_requires_exactly_one_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"text"',
        "{} {}",
        "{},{}",
        "{}]",
        "{},",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": [0.5 1], "b": 2}',
        '{"a": [NaN, 1], "b": 2}',
        '{"a": [oops], "b": 2}',
    ]
    check(
        lambda text: parse_json_object(text).isNotNull(),
        "string",
        [(t, True) for t in valid] + [(t, False) for t in invalid],
    )


def test_parse_json_object_tolerates_type_mismatch_but_rejects_malformed_field(check):
    cases = [
        ('{"a": 5, "b": "x"}', "x"),
        ('{"a": [1 2], "b": "x"}', None),
        ('{"a": [NaN], "b": "x"}', None),
    ]
    for field_type in ("array<string>", "variant"):
        check(
            lambda text: parse_json_object(text, f"struct<a:{field_type},b:string>")[
                "b"
            ],
            "string",
            cases,
        )


def test_is_json_requires_exactly_one_value(check):
    valid = ["null", "1", '""', "[1, 2]", "{}"]
    invalid = [None, "", "1, 2", "nul", "[1", "1]"]
    check(
        is_json,
        "string",
        [(text, True) for text in valid] + [(text, False) for text in invalid],
    )


def test_skip_detection_and_ratio_cleaning(check):
    check(
        is_skip,
        "double",
        [(None, False), (NAN, False), (-1.0, True), (0.25, True), (0.26, False)],
    )
    check(
        clean_ratio,
        "double",
        [(None, 1.0), (NAN, 1.0), (-0.2, 0.0), (0.5, 0.5), (1.4, 1.0)],
    )


def test_utc_functions_ignore_session_time_zone(check):
    timestamp = datetime(2026, 3, 8, 2, 24, 4, 476000, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)
    check(
        utc_date,
        "timestamp",
        [(timestamp, date(2026, 3, 8)), (before_epoch, date(1969, 12, 31))],
    )
    check(utc_hour, "timestamp", [(timestamp, NOON.replace(hour=2))])
    iso_cases = [
        (ts, ts.isoformat(timespec="microseconds"))
        for ts in (timestamp, NOON, before_epoch)
    ]
    check(utc_text, "timestamp", iso_cases)
    out_of_range = [(seconds, None) for seconds in (253402300800, -1, 2**62)]
    check(
        utc_month, "bigint", [(0, "1970-01"), (253402300799, "9999-12"), *out_of_range]
    )


def test_client_timestamp_parsing(check):
    valid = [
        "2026-03-08T12:00:00",
        "2026-03-08T12:00:00.0Z",
        "2026-03-08T11:30:00-00:30",
        "2026-03-09T11:00:00+23:00",
    ]
    invalid = [
        "2026-02-30T00:00:00",
        "2026-03-08T12:00:60",
        "2026-03-08 12:00:00",
        "2026-03-08T12:00:00.1234567",
    ]
    invalid += ["177", ""]
    micros = int(NOON.timestamp()) * 10**6
    check(
        client_time_micros,
        "string",
        [(text, micros) for text in valid] + [(text, None) for text in invalid],
    )
