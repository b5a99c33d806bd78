import math
from datetime import date, time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import at
from tickloom.functions import clock, text
from tickloom.functions.payloads import with_json_object, with_json_objects
from tickloom.functions.prices import (
    gcd,
    floor_to_tick_scalar,
    floor_to_tick,
    strike_from_atm,
)


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame(pa.table({"x": inputs}), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


# The malformed strings below are synthetic test data.
PARSER_CASES = [
    (
        text.decimal_number,
        {"12": 12.0, "-0.50": -0.5, "007.1": 7.1},
        [
            "",
            "NaN",
            "1e3",
            "1.",
            ".5",
            "+1",
            " 1",
            "1\n",
            "1,204.50",
            "1d",
            "٣",
            "9" * 400,
        ],
    ),
    (text.whole_number, {"-0": 0, "9" * 18: 10**18 - 1}, ["1.0", "1" * 19, "--1"]),
    (
        text.whole_part,
        {"-7.9": -7, "9223372036854775807.5": 2**63 - 1},
        ["9223372036854775808", "7."],
    ),
    (
        text.small_count,
        {"2.7": 2, "0": 0, "999999999": 999999999},
        ["-1", "two", "1234567890", "2 "],
    ),
    (
        text.iso_date,
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
        [
            "2023-02-29",
            "2024-3-01",
            "2024-03",
            "2024-03-01 ",
            "0000-01-01",
            "01-03-2024",
        ],
    ),
    (
        text.day_first_date,
        {"28-03-2024": date(2024, 3, 28)},
        ["2024-03-28", "31-04-2024", "28-03-20245"],
    ),
    (
        text.iso_timestamp,
        {"2024-03-10 02:30:00": at("2024-03-10 02:30")},
        [
            "2024-03-10 24:00:00",
            "2024-03-10 09:15:60",
            "2024-03-10T09:15:00",
            "2024-03-10 09:15",
        ],
    ),
    (
        text.day_first_timestamp,
        {"27/03/2024 09:15:01": at("09:15:01")},
        ["27/03/2024", "2024-03-27 09:15:01"],
    ),
]


@pytest.mark.parametrize(
    "reader, readable, unreadable",
    PARSER_CASES,
    ids=[case[0].__name__ for case in PARSER_CASES],
)
def test_text_is_parsed_strictly(spark, reader, readable, unreadable):
    actual = evaluate(spark, reader("x"), [*readable, *unreadable, None])
    assert actual == [*readable.values(), *[None] * (len(unreadable) + 1)]


def test_parses_only_well_formed_json_of_expected_type(spark):
    # Synthetic payloads, most of them deliberately malformed.
    invalid = [
        '{"a":"b"} x',
        "{'a':'b'}",
        '{"a":"b"},{}',
        '{"a":"b"}]',
        '{"a":',
        "[{},null]",
        "[1]",
        "null",
        "",
        None,
    ]
    df = spark.createDataFrame(
        pa.table({"body": [' {"a":"b","A":null}\n', '[{"a":"b"},{}]', "[]", *invalid]})
    )
    parsed = with_json_objects(
        with_json_object(df, "body", "one"), "body", "many"
    ).collect()
    assert [(row.one, row.many) for row in parsed] == [
        ({"a": "b", "A": None}, None),
        (None, [{"a": "b"}, {}]),
        (None, []),
        *[(None, None)] * len(invalid),
    ]


def test_floor_to_tick_matches_scalar_version_and_is_monotonic(spark):
    prices = (np.arange(-400, 40_000) * 0.0025).tolist()
    floored = evaluate(spark, floor_to_tick("x"), prices, "double")
    assert (
        floored == [floor_to_tick_scalar(price) for price in prices] == sorted(floored)
    )
    assert [floor_to_tick_scalar(price) for price in (1.15, 2.30, 100.07, 100.05)] == [
        1.10,
        2.25,
        100.05,
        100.05,
    ]


def test_strike_from_atm_rounds_half_to_even(spark):
    assert evaluate(
        spark, strike_from_atm("x", lit(50.0)), [125.0, 175.0, 174.9], "double"
    ) == [100, 200, 150]
    assert evaluate(spark, strike_from_atm("x", lit(0.1), -2), [0.52], "double") == [
        0.3
    ]


def test_gcd_handles_worst_case_input(spark):
    fibonacci = [7540113804746346429, 4660046610375530309]
    inputs = [[], [0, 0], [250, 1000, 375], fibonacci, fibonacci[::-1]]
    assert evaluate(spark, gcd("x"), inputs, "array<bigint>") == [
        math.gcd(*numbers) for numbers in inputs
    ]


def test_wall_clock_time_ignores_session_time_zone(spark):
    in_new_york_dst_gap = at("2024-03-10 02:30:59.900")
    before_epoch = at("1969-12-31 23:59:59.500")
    floored = evaluate(
        spark,
        clock.floor_time("x"),
        [in_new_york_dst_gap, before_epoch],
        "timestamp_ntz",
    )
    assert floored == [at("2024-03-10 02:30"), at("1969-12-31 23:59")]
    assert evaluate(
        spark, clock.at_time("x", time(2, 15)), [date(2024, 3, 10)], "date"
    ) == [at("2024-03-10 02:15")]


@pytest.mark.parametrize(
    "exchange, expected",
    [("NSE", [0, 1, 1, 0, 0]), ("MCX", [1, 1, 1, 1, 0]), ("BSE", [1, 1, 1, 1, 1])],
)
def test_in_session_excludes_closing_time(spark, exchange, expected):
    times = [
        at(ts) for ts in ("09:14:59", "09:15:00", "15:29:59", "15:30:00", "23:30:00")
    ]
    assert (
        evaluate(spark, clock.in_session("x", lit(exchange)), times, "timestamp_ntz")
        == expected
    )
