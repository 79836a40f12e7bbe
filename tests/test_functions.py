import ipaddress
import json
from datetime import UTC, datetime, timedelta
from random import Random
from urllib.parse import quote
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netlens.functions import ip
from netlens.functions.json_values import is_single_json_value, render_json
from netlens.functions.numbers import parse_double, round_exact, parse_digits
from netlens.functions.text import capitalize, percent_encode
from netlens.functions.times import (
    TimeRange,
    bucket_end,
    format_iso_time,
    parse_iso_time,
    utc_date,
)
from netlens.operators.parsing import parse_objects
from netlens.schemas import DOUBLE, INT, LONG, TEXT, TIME, make_struct
from tests.support import to_dicts, table


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expr(expr, values, data_type=TEXT):
        df = table(
            spark,
            make_struct(place=INT, x=data_type),
            ({"place": n, "x": x} for n, x in enumerate(values)),
        )
        return [
            row["y"]
            for row in to_dicts(df.select("place", expr.alias("y")).orderBy("place"))
        ]

    return evaluate_expr


def test_ip_addresses_round_trip_through_long(evaluate):
    ip_longs = [0, 2**31 - 1, 2**31, 2**32 - 1, *Random(1).sample(range(2**32), 500)]
    ip_strings = [str(ipaddress.IPv4Address(ip_long)) for ip_long in ip_longs]
    assert evaluate(ip.ip_to_long("x"), ip_strings) == ip_longs
    assert evaluate(ip.long_to_ip("x"), [*ip_longs, None], LONG) == [*ip_strings, None]


def test_ip_to_long_returns_null_for_invalid_ipv4(evaluate):
    invalid = [
        None,
        "",
        "10.1",
        "256.1.1.1",
        "01.1.1.1",
        "1.1.1.1\n",
        " 1.1.1.1",
        "1.1.1.1.1",
        "::1",
        "0x1.1.1.1",
    ]
    invalid.append("\N{ARABIC-INDIC DIGIT ONE}.1.1.1")
    assert evaluate(ip.ip_to_long("x"), invalid) == [None] * len(invalid)


def test_host_bits_are_cleared_for_every_prefix_length(evaluate):
    cidrs = [f"203.129.77.255/{length}" for length in range(33)]
    normalized_cidr = ip.format_cidr(ip.cidr_network("x"), ip.cidr_prefix_length("x"))
    assert evaluate(normalized_cidr, cidrs) == [
        str(ipaddress.ip_network(cidr, strict=False)) for cidr in cidrs
    ]


@pytest.mark.parametrize("decimals", [0, 3, 7])
def test_round_exact_matches_python_round(evaluate, decimals):
    values = [hundredths / 100 / 100 for hundredths in range(-500, 10_001)] + [
        0.0625,
        0.1875,
        2.5,
        5e-8,
        1.5e-7,
    ]
    assert evaluate(round_exact("x", decimals), values, DOUBLE) == [
        round(value, decimals) for value in values
    ]


def test_numeric_parsing_is_strict(evaluate):
    assert (
        evaluate(parse_double("x"), [" 1e1 ", "+.5", "7.", "nan", "1d", "1,5", ""])
        == [10, 0.5, 7] + [None] * 4
    )
    assert (
        evaluate(parse_digits("x"), ["007", "-1", "1.0", " 1", "1234567890"])
        == [7] + [None] * 4
    )


def test_parse_iso_time_matches_python_fromisoformat(evaluate):
    valid = ["2025-03-09T02:30:00", "2024-02-29T23:59:59.5Z"]
    valid += ["2025-01-01T00:00:00.123456+0530", "2025-01-01T00:00:00-03:30"]
    valid += [
        "2025-01-01T00:00:00+1900",
        "2025-01-01T00:00:00.25-23:59",
        "2025-01-01T00:00:00+18:01",
    ]
    parsed = (datetime.fromisoformat(text) for text in valid)
    assert evaluate(parse_iso_time("x"), valid) == [
        t if t.tzinfo else t.replace(tzinfo=UTC) for t in parsed
    ]
    invalid = [
        "2025",
        "2025-02-29T00:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01T00:00:00.",
        "2025-01-01T00:00:00+01",
    ]
    invalid += [
        "2025-01-01T00:00:00+2400",
        "2025-01-01T00:00:00+19:60",
        "2025-02-29T00:00:00+1900",
    ]
    assert evaluate(parse_iso_time("x"), invalid) == [None] * len(invalid)


def test_datetime_functions_ignore_session_time_zone(evaluate):
    timestamps = [
        datetime(2025, 3, 9, tzinfo=UTC)
        + timedelta(minutes=30 * n, microseconds=-(n % 2))
        for n in range(-2, 30)
    ]
    assert evaluate(format_iso_time("x"), timestamps, TIME) == [
        f"{ts:%Y-%m-%dT%H:%M:%SZ}" for ts in timestamps
    ]
    assert evaluate(utc_date("x"), timestamps, TIME) == [ts.date() for ts in timestamps]
    hour = timedelta(hours=1)
    expected_ends = [
        ts.replace(minute=0, second=0, microsecond=0) + hour for ts in timestamps
    ]
    assert evaluate(bucket_end("x", hour), timestamps, TIME) == expected_ends


def test_time_range_widens_to_bucket_boundaries_and_uses_elapsed_time():
    def utc_time(hour, minute=0):
        return datetime(2025, 3, 9, hour, minute, tzinfo=UTC)

    assert TimeRange(utc_time(1, 20), utc_time(3, 1)).widened(
        timedelta(hours=1)
    ) == TimeRange(utc_time(1), utc_time(4))
    assert TimeRange(utc_time(1), utc_time(3)).widened(timedelta(hours=1)) == TimeRange(
        utc_time(1), utc_time(3)
    )
    assert TimeRange.before(
        utc_time(12).astimezone(ZoneInfo("America/New_York")), timedelta(hours=10)
    ).start == utc_time(2)
    with pytest.raises(ValueError):
        TimeRange(utc_time(2), utc_time(1))
    with pytest.raises(ValueError):
        TimeRange(datetime(2025, 1, 1), datetime(2025, 1, 2))


@given(st.lists(st.text(), min_size=30))
def test_percent_and_json_encoding_handle_arbitrary_text(evaluate, texts):
    texts = [*texts, "a b+*~%7E", "[]", '"\\']
    assert evaluate(percent_encode("x"), texts) == [
        quote(text, safe="") for text in texts
    ]
    rendered = evaluate(
        render_json({"a": [F.col("x"), 1, {"b": None}], "c": F.length("x")}),
        [*texts, None],
    )
    assert [json.loads(body) for body in rendered] == [
        {"a": [text, 1, {"b": None}], "c": None if text is None else len(text)}
        for text in [*texts, None]
    ]


def test_capitalize_uppercases_only_first_character(evaluate):
    assert evaluate(capitalize("x"), ["very HIGH", " high", ""]) == [
        "Very high",
        " high",
        "",
    ]


def test_json_parsing_requires_exactly_one_value(spark, evaluate):
    # Synthetic, deliberately malformed JSON; several cases try to escape the wrapper the parser adds.
    malformed = [
        "",
        "{",
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1}]}',
        '{"a":NaN}',
        None,
    ]
    malformed += [
        '{"a":1}],"values":[{"a":2}',
        '{"a":1},{"_seal":0}]}',
        "{'a':1}",
        '{"a":01}',
        '{"n":{"k":1,,"j":2}}',
    ]
    non_objects = ["null", "7", '"{}"', "[]", '[{"a":1}]', "true"]
    objects = {
        ' {"a":1}\r\n': 1,
        '{"a":"1"}': None,
        '{"a":1,"a":2}': 2,
        '{"n":[],"a":3}': 3,
        '{"A":1}': None,
    }
    objects['{"a":1,"a":4,"n":"mistyped"}'] = 4
    texts = [*malformed, *non_objects, *objects]
    df = table(spark, make_struct(text=TEXT), ({"text": text} for text in texts))
    rows_by_text = {
        row["text"]: row
        for row in to_dicts(
            parse_objects(df, "text", make_struct(a=INT, n=make_struct(k=INT)))
        )
    }
    expected_errors = (
        ["malformed"] * len(malformed)
        + ["not_object"] * len(non_objects)
        + [None] * len(objects)
    )
    assert [rows_by_text[text]["defect"] for text in texts] == expected_errors
    assert {text: rows_by_text[text]["parsed"]["a"] for text in objects} == objects
    assert evaluate(~is_single_json_value("x"), malformed) == [True] * len(malformed)
