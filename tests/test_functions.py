"""Tests for column expressions against values computed by hand or in plain Python."""

import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col

from flapboard.functions import clock, codes, documents, ratios, text
from flapboard.sources.literals import literal_df

CASES = {
    "clean_text": (
        lambda value: text.clean_text(value, 3),
        {
            None: None,
            "": None,
            " \n": None,
            "\xa0a\t": "a",
            " a b c": "a b",
            "a\nb": "a\nb",
        },
    ),
    "clean_text_cuts_code_points": (
        lambda value: text.clean_text(value, 2),
        {"\N{STATION}" * 3: "\N{STATION}" * 2, "a" * 100_000: "aa"},
    ),
    "as_integer": (
        text.as_integer,
        {
            " 60\n": 60,
            "\xa0-7": -7,
            "+1": 1,
            "60.0": None,
            "1e3": None,
            "9" * 30: 2**63 - 1,
        },
    ),
    "as_flag": (
        text.as_flag,
        {"1": True, " YES ": True, "False": False, "no": False, "10": None, None: None},
    ),
    "says_true": (
        text.says_true,
        {"true": True, "0": False, "maybe": False, None: False},
    ),
    "as_coordinate": (
        text.as_coordinate,
        {
            " -4.0000005": Decimal("-4.000001"),
            "0.0": None,
            "1000": None,
            "NaN": None,
            "4,5": None,
        },
    ),
    "uic_from_station_id": (
        codes.uic_from_station_id,
        {
            "A.B.8813003": "008813003",
            "A.00881300377": "008813003",
            "A.": "",
            "7": "000000007",
        },
    ),
    "uic_from_stop_id": (
        codes.uic_from_stop_id,
        {
            "tt:S8845001": "008845001",
            "88-45-00": "000884500",
            "bus-12345": None,
            None: None,
        },
    ),
    "country_from_uic": (
        codes.country_from_uic,
        {
            "008400319": "NL",
            "008813003": "BE",
            "009900000": "XX",
            "008": "XX",
            "": "XX",
        },
    ),
    "split_vehicle_type": (
        lambda value: array(*codes.split_vehicle_type(value)),
        {"s32": ["S", "32"], "S": ["S", None], "SX": ["SX", None], None: ["TRN", None]},
    ),
    "local_time_follows_the_clock_changes": (
        lambda value: clock.to_local(clock.from_epoch(text.as_integer(value))),
        {
            "1785138120": datetime(2026, 7, 27, 9, 42),
            "1792888200": datetime(2026, 10, 25, 2, 30),
            "1792891800": datetime(2026, 10, 25, 2, 30),
            "1785138120000": None,
        },
    ),
    "parse_document": (
        lambda value: documents.parse_document(value, "a string")["a"],
        {
            ' {"a": 60.0}\n': "60.0",
            '{"a": 1, "a": 2}': "2",
            '{"a": 1': None,
            '{"a": 1}}': None,
            '{"a": 1} {"a": 2}': None,
            '{"a": 1},"x":1': None,
            '{"a": 1},{"a": 2}': None,
            '{"a": 1},{"seal": 0}]': None,
            '{"a": "x,\\"{"}': 'x,"{',
            '[{"a": 1}]': None,
            "{'a': 1}": None,
        },
    ),
}


def evaluate_function(spark, function, values):
    df = literal_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_scalar_function(spark, name):
    function, expected = CASES[name]
    assert evaluate_function(spark, function, expected) == expected


def test_clean_text_trims_exactly_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    separators = "\x1c\x1d\x1e\x1f"
    cleaned = evaluate_function(spark, text.clean_text, characters)
    assert [char for char in characters if cleaned[char] is None] == [
        char for char in characters if char.isspace() and char not in separators
    ]


def test_case_key_grouping_matches_casefold(spark):
    cased_chars = [
        char for char in map(chr, range(sys.maxunicode)) if char.upper() != char.lower()
    ]
    keys = evaluate_function(
        spark, text.case_key, {*cased_chars, *(char.casefold() for char in cased_chars)}
    )
    pairs = {(key, value.casefold()) for value, key in keys.items()}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({folded for _, folded in pairs})
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-41, 42)
        for denominator in (0, 3, 8, 40, 200)
    ]
    pairs.append((5 * 10**10 - 1, 10**13))
    df = literal_df(spark, pairs, "top bigint, bottom bigint")
    for numerator, denominator, ratio in df.select(
        "*", ratios.rounded_ratio("top", "bottom")
    ).collect():
        expected = (
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if denominator
            else None
        )
        assert ratio == expected


def test_minutes_between_counts_boundaries_regardless_of_session_timezone(spark):
    start = datetime(2027, 3, 14, 1, 59, 59)
    end = datetime(2027, 3, 14, 2, 30)
    minutes = clock.minutes_between(
        clock.timestamp_ntz_literal(start), clock.timestamp_ntz_literal(end)
    )
    row = (
        spark.range(1)
        .select(minutes, clock.truncate_to_hour(clock.timestamp_ntz_literal(end)))
        .first()
    )
    assert tuple(row) == (31, datetime(2027, 3, 14, 2))
