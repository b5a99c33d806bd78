"""Test that indicators over the bar archive need no shuffle or count job and match results computed without it."""

import re
from datetime import date

import pytest

from tests.builders import random_bars, table, values
from tests.comparing import assert_same_rows
from tests.test_skew import get_executed_plan
from tickloom.jobs.bar_archive import BarArchive
from tickloom.jobs.indicator_store import standard_indicators
from tickloom.operators import indicators as ta
from tickloom.operators.bars import complete
from tickloom.operators.series import with_indicators
from tickloom.operators.skew import HOT_KEY_ROWS_SETTING, Census
from tickloom.sources.store import Store, Table

LONG_SERIES = [
    {**row, "low": None} if 300 < i < 500 else row
    for i, row in enumerate(random_bars(900))
]
BARS = LONG_SERIES + [
    row for token in range(2, 12) for row in random_bars(10 * token, token)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("archive") / "the desk's store"))
    initial_archive = BarArchive(store, buckets=4)
    for batch in (BARS[400:] * 2, BARS[:425], []):
        initial_archive.add(table(spark, "minute_bars", batch))
    # Drop the catalog entry to simulate a new session that only has the files.
    spark.sql(f"DROP TABLE {initial_archive._registered()}")
    return BarArchive(store)


def test_indicators_run_without_shuffle_or_count_job(spark, archive):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    actual_df = archive.series(complete_only=True).compute(*standard_indicators()).rows
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("planning") == []

    plan = get_executed_plan(actual_df)
    assert (
        "Exchange" not in plan
        and "Bucketed: true" in plan
        and len(re.findall(r"\bSort ", plan)) == 1
    )
    expected_df = with_indicators(
        complete(table(spark, "minute_bars", BARS)), *standard_indicators()
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow(), tolerance=0)


def test_single_instrument_read_prunes_buckets_and_filters_dates(archive):
    counts_df = (
        archive.bars(since=date(2024, 1, 2))
        .filter("instrument_token = 11")
        .groupBy("instrument_token")
        .count()
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(
        counts_df
    ) and values(counts_df) == [(11, 60)]


def test_long_series_is_split_using_stored_counts(
    spark, archive, configure, monkeypatch
):
    indicators = ta.sma(30), ta.ema(2)
    expected = with_indicators(
        complete(table(spark, "minute_bars", BARS)), *indicators
    ).toArrow()
    configure(HOT_KEY_ROWS_SETTING, 600)
    monkeypatch.delattr(Census, "of")
    series = archive.series(complete_only=True)
    assert series.is_split
    assert_same_rows(series.compute(*indicators).rows.toArrow(), expected, tolerance=0)


def test_counts_are_repaired_after_interrupted_load(spark, store, monkeypatch):
    archive = BarArchive(store, buckets=2)
    assert archive.series().rows.isEmpty()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace_partitions")
        archive.add(table(spark, "minute_bars", LONG_SERIES[:70]))
    assert archive.series().rows.count() == 70
    assert values(
        archive.add(table(spark, "minute_bars", LONG_SERIES[100:110])).day_counts(),
        "n_bars",
    ) == [10, 20, 50]
    with pytest.raises(ValueError, match="2 buckets"):
        BarArchive(store, buckets=3)
