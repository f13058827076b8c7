"""Tests for column expressions against Python reference implementations."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from isobarn.functions import conversion, times
from isobarn.functions.json import is_json, parse_strict, parse_for_text, read_as
from isobarn.functions.large_json import check_record, has_key
from isobarn.functions.zones import to_utc
from isobarn.schemas import TIMESTAMP
from tests import awkward
from tests.builders import make_df

# Limit the number of examples: each one is a batch of values and triggers a Spark job.
few_batches = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expressions(spark, data_type, inputs, *expressions):
    """Evaluate SQL expressions over the inputs as column `x` and return `(input, *results)` tuples."""
    df = make_df(spark, {"x": data_type}, [{"x": value} for value in inputs])
    return [tuple(row) for row in df.selectExpr("x", *expressions).collect()]


def parse_decimal_in_python(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    return (
        number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(number) < Decimal("9999999999.995")
        else None
    )


def is_valid_json_in_python(text, *, repeats_allowed):
    def check_duplicate_keys(pairs):
        if not repeats_allowed and len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(
            text, object_pairs_hook=check_duplicate_keys, parse_constant=reject_constant
        )
    except ValueError:
        return False
    return True


number_like = st.from_regex(
    r" ?[+-]?[0-9]{0,11}\.?[0-9]{0,4}([eE][+-]?[0-9])?[ |x\t]?", fullmatch=True
)


@few_batches
@given(st.lists(number_like, min_size=100, max_size=100))
@example(
    [
        "-12.345",
        "0.005",
        "-0.004",
        "9999999999.995",
        "-9999999999.994",
        "1e-999",
        "1e999",
        "1d",
        "0x1",
        "٣",
    ]
)
def test_decimal_parsing_matches_python(spark, texts):
    expressions = (
        conversion.to_decimal("x"),
        conversion.all_decimals(["'1'", "x", "string(NULL)"]),
    )
    for text, number, is_parseable in evaluate_expressions(
        spark, "STRING", texts, *expressions
    ):
        assert number == parse_decimal_in_python(text), text
        assert is_parseable == (number is not None), text


def test_decimal_parsing_handles_extreme_exponents_without_hanging(spark):
    expected = {
        **dict.fromkeys(
            ["0e38", "0.0e50", "1e-1000", "1e-999999999", "-0E+99999999999999999999"],
            Decimal("0.00"),
        ),
        **dict.fromkeys(
            ["1e10", "1e999999999", "1e2147483647", "-1e99999999999999999999"]
        ),
        "5e-3": Decimal("0.01"),
        f" 125{'0' * 1000}e-1002 ": Decimal("1.25"),
    }
    for convert in (conversion.to_decimal, conversion.checked_decimal):
        assert (
            dict(evaluate_expressions(spark, "STRING", expected, convert("x")))
            == expected
        )


def test_json_extraction_expands_scientific_notation_and_preserves_strings(spark):
    expected = {
        "1e7": "10000000",
        "1e-4": "0.0001",
        "-1.250E+2": "-125",
        "0.015e1": "0.15",
        "0e50": "0",
        "12.0": "12",
    }
    expected |= {
        "1e-9": "0.000000001",
        '"1e7"': "1e7",
        r'["\"1e7",2.5e7,true]': r'["\"1e7",25000000,true]',
    }
    assert (
        dict(
            evaluate_expressions(
                spark, "STRING", expected, read_as(parse_for_text("x"), "$", "STRING")
            )
        )
        == expected
    )


def test_timestamp_parsing_accepts_only_valid_values_in_expected_format(spark):
    expected = {
        "2024-02-29 9:05": datetime(2024, 2, 29, 9, 5),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2023-02-29 9:05",
                "2024-01-01 24:00",
                "2024-01-01 1:60",
                "0000-01-01 1:00",
            ]
        ),
        **dict.fromkeys(
            [
                " 2024-01-01 1:00",
                "2024-01-01 1:00\n",
                "2024-01-01T01:00",
                "2024-01-01 1:5",
                "1711670400",
            ]
        ),
    }
    assert (
        dict(evaluate_expressions(spark, "STRING", expected, conversion.to_time("x")))
        == expected
    )


def test_clock_to_minutes_parses_12_hour_times(spark):
    expected = {
        "12:05 AM": 5,
        "12:00 PM": 720,
        "11:59 PM": 1439,
        "13:00 PM": None,
        "06:12 am": None,
        "No set": None,
    }
    assert (
        dict(
            evaluate_expressions(
                spark, "STRING", expected, conversion.clock_to_minutes("x")
            )
        )
        == expected
    )


json_like = st.lists(
    st.sampled_from([*'[]{},: \n"', '"a"', '"a":', "1", "null", "NaN", "x"]), max_size=7
).map("".join)


@few_batches
@given(st.lists(json_like, min_size=200, max_size=200))
@example([*awkward.BODIES, *awkward.DOCUMENTS, "[1,]", "01", '"\t"', "﻿{}"])
def test_json_validation_matches_python(spark, texts):
    for text, is_valid, is_strictly_valid in evaluate_expressions(
        spark, "STRING", texts, is_json("x"), f"{parse_strict('x')} IS NOT NULL"
    ):
        assert is_valid == is_valid_json_in_python(text, repeats_allowed=True), text
        assert is_strictly_valid == is_valid_json_in_python(
            text, repeats_allowed=False
        ), text


@settings(deadline=None, database=None, max_examples=300)
@given(json_like, st.sampled_from([0, 98, 99, 100, 199]), st.integers(-1, 1))
def test_deeply_nested_json_validation_matches_python(text, depth, bracket_imbalance):
    nested_json = "[" * depth + text + "]" * (depth + bracket_imbalance)
    assert check_record(nested_json).sound == is_valid_json_in_python(
        nested_json, repeats_allowed=False
    )
    assert (has_key(nested_json, "a") is not None) == is_valid_json_in_python(
        nested_json, repeats_allowed=True
    )


def test_next_scheduled_run_across_dst_transitions(spark):
    schedule = times.HISTORY_SCHEDULE
    start_dates = (datetime(2024, 3, 9), datetime(2024, 11, 2))
    timestamps = [
        start + timedelta(minutes=20 * step)
        for start in start_dates
        for step in range(3 * 72)
    ]
    local_runs = [
        start + timedelta(days=days, hours=1, minutes=20)
        for start in start_dates
        for days in range(5)
    ]
    utc_runs = [
        run.replace(tzinfo=ZoneInfo(schedule.zone)).astimezone(UTC).replace(tzinfo=None)
        for run in local_runs
    ]
    for ts, next_run in evaluate_expressions(
        spark, TIMESTAMP, timestamps, schedule.next_due("x")
    ):
        assert next_run == min(run for run in utc_runs if run >= ts)


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    noon_utc = times.timestamp(
        datetime(2024, 3, 10, 13, tzinfo=ZoneInfo("Europe/Vienna"))
    )
    expressions = (
        times.start_of_hour("x"),
        times.format_to_minute("x"),
        times.seconds_between(noon_utc, "x"),
    )
    assert evaluate_expressions(spark, TIMESTAMP, [dst_gap_ts], *expressions) == [
        (dst_gap_ts, datetime(2024, 3, 10, 2), "2024-03-10 02:30", -34200)
    ]


def test_to_utc_supports_timezone_ids_not_listed_by_java(spark):
    local_noon = datetime(2024, 7, 1, 12)
    zones = ["EST", "HST", "MST", "ROC", "GMT+0", "Asia/Calcutta", "Etc/GMT+5"]
    for zone, utc_ts in evaluate_expressions(
        spark, "STRING", zones, to_utc(spark, times.timestamp(local_noon), "x")
    ):
        assert utc_ts == local_noon - ZoneInfo(zone).utcoffset(local_noon)
