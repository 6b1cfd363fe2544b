import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropmart.functions import dates, payloads, times
from dropmart.functions.ids import normalize_id
from dropmart.functions.numbers import safe_divide
from tests.rows import create_df, values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, schema, rows, expression):
    return values(
        create_df(spark, schema, rows).select(expression.alias("result")), "result"
    )


def match_keys(spark, ids):
    return evaluate_expression(
        spark, "id string", [(text,) for text in ids], normalize_id("id")
    )


@pytest.mark.parametrize(
    "spellings",
    [
        ["HUB-A", "hub-a", "HÜB-À", "Hu\N{COMBINING DIAERESIS}b-a"],
        ["Łódź", "LODZ"],
        ["Straße", "STRASSE"],
        ["İzmir", "izmir"],
        ["οδός", "ΟΔΟΣ"],
        ["Huế📦", "HUE📦"],
    ],
)
def test_normalize_id_ignores_case_and_accents(spark, spellings):
    assert len(set(match_keys(spark, spellings))) == 1


def test_normalize_id_preserves_differences_other_than_case_and_accents(spark):
    ids = ["A", "A ", " A", "A-", "A_", "", None, "A📦", "हब", "हाब"]
    assert len(set(match_keys(spark, ids))) == len(ids)


def test_safe_divide_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [(1, 200), (-1, 200), (10**17 - 1, 2 * 10**19), (2, 3), (1, 0), (None, 2)]
    actual = evaluate_expression(
        spark, "a decimal(25,2), b decimal(25,3)", cases, safe_divide("a", "b")
    )
    assert actual == [Decimal("0.01"), Decimal("-0.01"), 0, Decimal("0.67"), None, None]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 2000)), min_size=50
    )
)
def test_safe_divide_matches_exact_arithmetic(spark, pairs):
    hundredths = [floor(abs(Fraction(100 * a, b)) + Fraction(1, 2)) for a, b in pairs]
    expected = [Decimal(n).copy_sign(a) / 100 for n, (a, _) in zip(hundredths, pairs)]
    assert (
        evaluate_expression(spark, "a bigint, b bigint", pairs, safe_divide("a", "b"))
        == expected
    )


def test_round_to_millis_rounds_half_up(spark):
    starts = [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(1969, 1, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    offsets = {499: 0, 500: 1_000, 1_000: 1_000, 999_499: 999_000, 999_500: 1_000_000}
    rows = [
        (start + timedelta(microseconds=offset),)
        for start in starts
        for offset in offsets
    ]
    expected = [
        start + timedelta(microseconds=offset)
        for start in starts
        for offset in offsets.values()
    ]
    assert (
        evaluate_expression(spark, "t timestamp_ntz", rows, times.round_to_millis("t"))
        == expected
    )


def test_elapsed_minutes_truncate_toward_zero_and_ignore_dst(spark):
    start = datetime(2025, 3, 9, 1, 30)
    intervals = [
        (start, start + timedelta(seconds=offset))
        for offset in (59.999, -59.999, -90, 3600)
    ]
    minutes = times.elapsed("a", "b", times.MINUTE)
    assert evaluate_expression(
        spark, "a timestamp_ntz, b timestamp_ntz", intervals, minutes
    ) == [0, 0, -1, 60]


def test_calendar_attributes_match_python_datetime(spark):
    days = [date(2019, 12, 1) + timedelta(days=n) for n in range(2600)]
    df = create_df(spark, "d date", [(day,) for day in days]).select(
        dates.calendar_attributes("d")
    )
    assert list(map(tuple, df.collect())) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            *day.isocalendar()[:2],
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%b}",
            day.day,
            day.isoweekday(),
            f"{day:%a}",
            int(day.isoweekday() > 5),
        )
        for day in days
    ]


def test_is_valid_json_requires_exactly_one_well_formed_value(spark):
    valid = [
        "{}",
        " [1, null] ",
        "null",
        "-0.5e3",
        '"x"',
        "true",
        '{"a": 1, "a": 2}',
        '"\\u00e9"',
    ]
    # Synthetic, deliberately malformed JSON.
    invalid = [
        "",
        " ",
        "{x",
        "{'a': 1}",
        '{"a": 1} x',
        "1 2",
        "1,2",
        "1] x",
        "[1,]",
        "NaN",
        "01",
    ]
    invalid += [
        '"a\tb"',
        '"\\q"',
        "{}}",
        "[1][2]",
        '{"a": Infinity}',
        '"',
        "/* */ 1",
        "1.",
        "+1",
    ]
    rows = [(text,) for text in valid + invalid]
    actual = dict(
        zip(
            valid + invalid,
            evaluate_expression(spark, "t string", rows, payloads.is_valid_json("t")),
        )
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_is_valid_json_detects_truncation_of_large_payload(spark):
    text = json.dumps({"note": "x" * 1_000_000, "items": list(range(50_000))})
    assert evaluate_expression(
        spark, "t string", [(text,), (text[:-1],)], payloads.is_valid_json("t")
    ) == [1, 0]


def test_int_or_null_identifies_integers_by_numeric_value(spark):
    json_values = [
        "2",
        "2.0",
        "2e1",
        "2.5",
        '"2"',
        "true",
        "null",
        "2147483648",
        "1e300",
        "1e-40",
    ]
    int_expr = payloads.int_or_null(F.parse_json("t"))
    actual = evaluate_expression(
        spark, "t string", [(text,) for text in json_values], int_expr
    )
    assert actual == [2, 2, 20] + [None] * 7
