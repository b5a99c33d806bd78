"""Test that skew handling splits hot keys without changing results."""

import random
import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import at, random_bars, table, values
from tests.comparing import assert_same_rows
from tickloom.operators import bars as bar_operators
from tickloom.operators.changes import find_changes
from tickloom.operators.feed import QUOTE_KEY, with_last_quote
from tickloom.operators.joins import as_of_join, band_join, fan_out, lookup_join
from tickloom.operators.lookups import expand_combinations
from tickloom.operators.pivots import level_touches, with_pivots
from tickloom.operators.quality import audit_bars
from tickloom.operators.skew import HOT_KEY_ROWS_SETTING, Ordering
from tickloom.plans import accounts, contracts, indicators, strategy

DAILY_SUMMARY_OPERATORS = [
    with_pivots,
    level_touches,
    partial(bar_operators.resample, periods={7: 0}),
]


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "key", ["abs(id)", "nullif(id, 0)"], ids=["never null", "nullable"]
)
def test_lookup_join_splits_hot_key_when_lookup_is_aggregated(spark, configure, key):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    requests_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", f"IF(id % 3 > 0, 7, {key}) AS name"
    )
    lookup_df = spark.range(1_000).groupBy(expr(f"{key} AS name")).count()
    assert "skew=true" in get_executed_plan(lookup_join(requests_df, lookup_df, "name"))
    assert "skew=true" not in get_executed_plan(
        requests_df.join(lookup_df, "name", "left")
    )


def test_ordering_splits_hot_key_into_ranges(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 50)
    data = [("hot", n**3) for n in range(400)] + [
        ("cold", 5),
        ("cold", 10**7),
        ("single", -1),
    ]
    df = spark.createDataFrame(data, "key string, position bigint")
    ordering = Ordering.of(df, "key", "position")
    assert len(ordering.cuts) >= 8

    expected = []
    for key, position in sorted(data):
        preceding = [
            other_pos
            for other_key, other_pos in data
            if other_key == key and other_pos < position
        ]
        expected.append(
            (key, position, max(preceding, default=None), len(preceding) + 1)
        )
    result_df = ordering.with_number(
        ordering.with_previous(df, "position", "previous"), "number"
    )
    assert values(result_df, "key", "position", "previous", "number") == expected


@pytest.mark.parametrize("stretch", [None, "seq DIV 12"])
def test_find_changes_tracks_hot_key_across_batches(spark, configure, stretch):
    configure(HOT_KEY_ROWS_SETTING, 40)
    rng = random.Random(1)
    events = [(rng.choice("aaab"), seq, rng.choice([1, 1, 1, 2])) for seq in range(300)]
    expected, last_by_key = [], {}
    for key, seq, value in events:
        previous, count = last_by_key.get(key, (None, 0))
        if value != previous:
            expected.append((key, seq, previous, count + 1))
            last_by_key[key] = value, count + 1

    actual, state_df = [], None
    for batch in (events[:200] + [events[50]] * 100, events[150:200:3] + events[200:]):
        df = spark.createDataFrame(batch, "key string, seq bigint, value int")
        changes_df, state_df = find_changes(
            df, state_df, "key", "seq", "value", stretch and expr(stretch)
        )
        actual += values(changes_df, "key", "seq", "previous", "change_no")
    assert sorted(actual) == sorted(expected)


def test_hot_contract_depth_is_forward_filled_across_ranges(
    spark, medium_data, configure
):
    baseline = accounts.depth_liquidity(spark, medium_data).toArrow()
    configure(HOT_KEY_ROWS_SETTING, 10)
    assert max(baseline["n_messages"].to_pylist()) > 10
    assert_same_rows(accounts.depth_liquidity(spark, medium_data).toArrow(), baseline)


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_large_combination_is_expanded_across_partitions(spark):
    expiries = [at("09:15").date() + timedelta(days) for days in range(8)]
    combo = dict(
        names=[f"N{n}" for n in range(20)],
        expiries=expiries,
        strikes=[float(n) for n in range(50)],
    )
    requests_df = table(spark, "lookup_requests", [dict(request_id=1, combo=combo)])
    sizes = count_rows_per_partition(
        expand_combinations(requests_df, table(spark, "instruments", []))
    )
    assert sum(sizes) == 20 * 8 * 50 * 2 and max(sizes) < sum(sizes) / 4


def test_few_requests_with_many_matches_are_salted(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    requests_df = spark.range(16).selectExpr("id AS request_id", "id DIV 100 AS name")
    sizes = count_rows_per_partition(
        fan_out(requests_df, spark.range(900).selectExpr("id DIV 1000 AS name"), "name")
    )
    assert sum(sizes) == 16 * 900 and len(sizes) >= 4


@pytest.mark.parametrize(
    "query, scans, exchanges",
    [(contracts.strike_step_gcd, 1, 1), (indicators.pivot_standard, 2, 2)],
)
def test_plan_has_no_redundant_scans_or_shuffles(
    spark, small_data, query, scans, exchanges
):
    plan = get_executed_plan(query(spark, small_data))
    assert [
        len(re.findall(rf"\b{node} ", plan)) for node in ("FileScan", "Exchange")
    ] == [scans, exchanges]


@pytest.mark.parametrize("operator", DAILY_SUMMARY_OPERATORS)
def test_daily_row_counts_and_aggregates_share_one_scan(spark, operator):
    bars_df = table(spark, "minute_bars", random_bars(120))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert operator(bars_df.mapInArrow(count_rows_read, bars_df.schema)).collect()
    assert rows_read.value == 2 * 120


@pytest.mark.parametrize("same_day, overnight", [(False, 1.0), (True, None)])
def test_last_quote_is_forward_filled_overnight_unless_same_day_is_set(
    spark, same_day, overnight
):
    quotes = [
        ("NFO", "7", 1, at("2024-03-26 15:29"), 1.0),
        ("NFO", "7", 2, at("09:20"), 2.0),
    ]
    quotes = spark.createDataFrame(
        quotes, [*QUOTE_KEY, "msg_seq", "received_at", "ltp"]
    )
    requests = [
        ("NFO", "7", ts) for ts in (None, at("09:19"), at("09:20"), at("15:00"))
    ]
    requests_df = spark.createDataFrame(requests, ["venue", "code", "asked_at"])
    result_df = with_last_quote(
        requests_df, quotes, ["venue", "code"], "asked_at", same_day
    )
    assert [price for _, price in values(result_df, "asked_at", "quote.ltp")] == [
        None,
        overnight,
        2.0,
        2.0,
    ]


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)
    probes = [
        (key, at("09:00") + timedelta(seconds=second))
        for key in "abc"
        for second in range(0, 3_000, 20)
    ]
    facts = [
        (*probe, rng.choice([None, index]))
        for index, probe in enumerate(rng.sample(probes[:300], 40))
    ]
    expected = []
    for key, ts in probes:
        matches = [
            (fact_ts, value)
            for k, fact_ts, value in facts
            if k == key and fact_ts <= ts and value is not None
        ]
        expected.append((key, ts, max(matches)[1] if matches else None))

    probes_df = spark.createDataFrame(probes, "key string, ts timestamp_ntz")
    facts_df = spark.createDataFrame(facts, "key string, ts timestamp_ntz, value int")
    assert (
        values(
            as_of_join(probes_df, facts_df, "key", "ts", ["value"], bucket_seconds=60)
        )
        == expected
    )


@pytest.mark.parametrize("hot_key_rows", [250_000, 10], ids=["plain", "salted"])
def test_band_join_matches_brute_force(spark, configure, hot_key_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    strikes = [-5.0, 0.0, 0.001, 1.0, 99.0, 100.0, 103.0, 1e7, 1e12, None]
    bands = [("x", low, high) for low in strikes for high in strikes]
    requests_df = spark.createDataFrame(
        bands, "name string, strike_low double, strike_high double"
    )
    result_df = band_join(
        requests_df.withColumn("request_id", F.hash("strike_low", "strike_high")),
        spark.createDataFrame(
            [("x", strike) for strike in strikes], "name string, strike_price double"
        ),
        "name",
    )
    triples = [
        (low, strike, high)
        for _, low, high in bands
        for strike in strikes
        if None not in (low, strike, high)
    ]
    expected = sorted(triple for triple in triples if list(triple) == sorted(triple))
    assert values(result_df, "strike_low", "strike_price", "strike_high") == expected


@pytest.mark.parametrize(
    "operator",
    [
        bar_operators.daily_bars,
        bar_operators.last_bars,
        audit_bars,
        *DAILY_SUMMARY_OPERATORS,
    ],
)
def test_splitting_hot_key_of_duplicate_bars_preserves_results(
    spark, configure, operator
):
    distinct_bars = random_bars(120)
    bars_df = table(spark, "minute_bars", distinct_bars + distinct_bars[-1:] * 500)
    baseline = operator(bars_df).toArrow()
    configure(HOT_KEY_ROWS_SETTING, 100)
    assert bar_operators.count_rows_per_day(bars_df).has_hot_key
    assert_same_rows(operator(bars_df).toArrow(), baseline, tolerance=0)


@pytest.mark.parametrize(
    "query, hot_key_rows",
    [
        (strategy.trade_lifecycle, 500),
        (contracts.strike_step_gcd, 5),
        (contracts.strike_step_min, 5),
        (contracts.lookup_derivative, 5),
        (accounts.related_orders, 5),
        (accounts.realised_pnl, 1),
        (indicators.trend_legs, 2_000),
    ],
)
def test_low_hot_key_threshold_preserves_query_results(
    spark, small_data, configure, query, hot_key_rows
):
    baseline = query(spark, small_data).toArrow()
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    assert_same_rows(query(spark, small_data).toArrow(), baseline, tolerance=0)


@pytest.mark.parametrize(
    "query, arrow_passes, prices_read",
    [
        (indicators.wma_hma, 0, ["close"]),
        (indicators.ema_rma, 1, ["close"]),
        (indicators.adx, 1, bar_operators.PRICES),
    ],
)
def test_indicator_plan_has_one_shuffle_and_one_sort(
    spark, small_data, configure, query, arrow_passes, prices_read
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_executed_plan(query(spark, small_data))
    counts = [
        len(re.findall(rf"\b{node} ", plan))
        for node in ("Exchange", "Sort", "MapInArrow")
    ]
    assert counts == [1, 1, arrow_passes]
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "instrument_token",
        "ts",
        *prices_read,
    ]
