"""Lookup, strike-band and as-of joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    explode,
    expr,
    last,
    lit,
    sequence,
)

from tickloom.functions.clock import DAY, time_bucket_index
from tickloom.functions.columns import Key, names
from tickloom.operators.skew import hot_key_rows, repartition_by_size, spread
from tickloom.sources.scratch import materialize_with_stats

# Strikes are bucketed on a log scale, each bucket about 3% wide. Out-of-bounds strikes are clamped to the end buckets.
_BUCKETS_PER_LOG_UNIT = 32
_STRIKE_BUCKET_BOUNDS = (0.01, 1e7)


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, on: Key, how: str = "left"
) -> DataFrame:
    """Equi-join to a dimension table so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle. A
    dimension just aggregated on the same key would skip that shuffle and leave the hot key in a single
    task. The extra join key is always 0, written so that the optimizer cannot constant-fold it: it forces
    the shuffle without changing the result. Spark still broadcasts small dimensions automatically.
    """
    on = names(on)
    dummy_key = expr(f"hash({on[0]}) % 1")
    left_df = df.withColumn("_reshuffle", dummy_key)
    right_df = dimension_df.withColumn("_reshuffle", dummy_key)
    return left_df.join(right_df, [*on, "_reshuffle"], how).drop("_reshuffle")


def fan_out(
    requests_df: DataFrame, matches_df: DataFrame, on: Key, how: str = "inner"
) -> DataFrame:
    """Equi-join each request (identified by ``request_id``) to all of its matches, salting hot keys.

    The skew is in the join output, which AQE cannot detect from the input sizes. If a key's request count
    times its match count is too large for one task, its requests are salted into groups with bounded
    output, and only that key's matches are replicated to each group.
    """
    on, max_rows = names(on), hot_key_rows(requests_df.sparkSession)
    tagged_keys_df = requests_df.selectExpr(*on, "true AS _asks").unionByName(
        matches_df.selectExpr(*on, "false AS _asks")
    )
    salt_count_sql = f"least(count_if(_asks), count_if(_asks) * greatest(count_if(NOT _asks), 1) DIV {max_rows} + 1) AS _groups"
    hot_keys_df = materialize_with_stats(
        tagged_keys_df.groupBy(*on).agg(expr(salt_count_sql)).filter("_groups > 1")
    )
    if hot_keys_df.isEmpty():
        return lookup_join(spread(requests_df), matches_df, on, how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, on)
            .fillna(1, "_groups")
            .withColumn("_salt", expr(salt_sql))
            .drop("_groups")
        )

    salted_df = spread(add_salt(requests_df, "pmod(hash(request_id), _groups)"))
    return lookup_join(
        salted_df,
        add_salt(matches_df, "explode(sequence(0, _groups - 1))"),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def _strike_bucket(strike_col: str) -> Column:
    min_strike, max_strike = _STRIKE_BUCKET_BOUNDS
    return expr(
        f"floor({_BUCKETS_PER_LOG_UNIT} * ln(least(greatest({strike_col}, {min_strike}D), {max_strike}D)))"
    )


def band_join(bands_df: DataFrame, contracts_df: DataFrame, on: Key) -> DataFrame:
    """Range-join each request to the contracts with ``strike_price`` from ``strike_low`` to ``strike_high``, inclusive.

    A request is compared only with contracts in the strike buckets that its band covers, not the whole option chain.
    """
    covered_buckets = sequence(
        _strike_bucket("strike_low"), _strike_bucket("strike_high")
    )
    candidates_df = fan_out(
        bands_df.filter("strike_low <= strike_high").withColumn(
            "_bucket", explode(covered_buckets)
        ),
        contracts_df.withColumn("_bucket", _strike_bucket("strike_price")),
        [*names(on), "_bucket"],
    )
    return candidates_df.filter("strike_price BETWEEN strike_low AND strike_high").drop(
        "_bucket"
    )


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    on: Key,
    time_col: str,
    value_cols: Sequence[str],
    bucket_seconds: int = DAY,
    n_rows: int = 0,
) -> DataFrame:
    """Add to each probe row the last non-null fact value of each of ``value_cols`` at or before its ``time_col``.

    Both sides need non-null keys and times, and at most one row per key and time (for facts, per value column).
    They are unioned and sorted within each key and time bucket. Each bucket starts with a seed row holding the
    last values from all earlier buckets, so the lookback is unbounded. ``n_rows`` is an optional row count
    estimate that determines the number of partitions for the sort.
    """
    on = names(on)
    bucket = time_bucket_index(time_col, bucket_seconds)
    probes_df = probes_df.withColumns({"_bucket": bucket, "_probe": lit(True)})
    facts_df = facts_df.select(*on, time_col, *value_cols, bucket.alias("_bucket"))

    def forward_fill(
        target_df: DataFrame,
        source_df: DataFrame,
        partition_cols: list[str],
        sort_cols: list[Column],
        estimated_rows: int,
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        filled_cols = {
            name: last(name, ignorenulls=True).over(running_window)
            for name in value_cols
        }
        combined_df = repartition_by_size(
            target_df.unionByName(source_df, allowMissingColumns=True),
            estimated_rows,
            *partition_cols,
        )
        return combined_df.withColumns(filled_cols).filter("_probe").drop("_probe")

    last_values = (
        expr(f"max_by({name}, {time_col}) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in value_cols
    )
    seeds_df = forward_fill(
        probes_df.select(*on, "_bucket", "_probe").distinct(),
        facts_df.groupBy(*on, "_bucket").agg(*last_values),
        partition_cols=on,
        sort_cols=[asc("_bucket"), asc_nulls_last("_probe")],
        estimated_rows=0,
    )
    seeded_facts_df = facts_df.unionByName(seeds_df, allowMissingColumns=True)
    time_order = [asc_nulls_first(time_col), asc_nulls_first("_probe")]
    return forward_fill(
        probes_df, seeded_facts_df, [*on, "_bucket"], time_order, n_rows
    ).drop("_bucket")
