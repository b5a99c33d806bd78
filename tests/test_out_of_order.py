"""Test that out-of-order files within the allowed delay do not change results and that late rows are counted."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import percentile_approx

from tests.builders import at, instrument, table, tick, values
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.test_streaming import JOBS
from tickloom.functions.clock import epoch_seconds
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs
from tickloom.streaming import replay
from tickloom.streaming.crosscheck import FeedCrosscheck
from tickloom.streaming.finished_bars import FinishedBars
from tickloom.streaming.reorder import ARRIVAL_TIME_COLUMNS, ReorderBuffer, ReorderedJob
from tickloom.streaming.silences import FeedGapDetector

DELAYS = {
    "finished": 1_800,
    "silences": 120,
    "atm": 1_800,
    "strategy": 1_800,
    "indicators": 1_800,
    "orders": 86_400,
}


@pytest.fixture(scope="module")
def results_of_swapped_files(spark, small_data, run_side_by_side):
    def replay_swapped(name):
        inputs = Inputs(spark, small_data)
        store = Store.scratch(spark)
        delay = DELAYS[name]
        job = (
            FinishedBars(store, inputs["instruments"], delay)
            if name == "finished"
            else JOBS[name][0](store, inputs)
        )
        job = job if hasattr(job, "delay") else ReorderedJob(job, delay)
        source_df = inputs[job.source]
        arrival_second = epoch_seconds(ARRIVAL_TIME_COLUMNS[job.source])
        (split_second,) = source_df.agg(percentile_approx(arrival_second, 0.25)).first()
        chunk_id = sum(
            (arrival_second >= split_second + step * delay // 2).cast("int")
            for step in (-1, 0, 1)
        )
        assert source_df.select(chunk_id).distinct().count() >= 3
        for index, stream in replay.deliver(
            source_df, job.source, chunk_id, [0, 2, 1, 3]
        ):
            if index == 3:
                job.end_input()
            if index >= 2:
                job.catch_up(stream)
        return job.result().toArrow(), values(job.dropped(), "drop_reason")

    return run_side_by_side(replay_swapped)


@pytest.mark.parametrize("name", DELAYS)
def test_swapping_two_files_does_not_change_results(
    results_of_swapped_files, small_data, name
):
    actual, drop_reasons = results_of_swapped_files[name].result()
    assert_same_rows(actual, run_duckdb_query(JOBS[name][-1], small_data))
    assert not {"overdue", "bar_finished"} & set(drop_reasons)


def test_reorder_buffer_emits_rows_after_delay_and_counts_late_rows(store, deliver):
    job = ReorderBuffer(store, "ticks", delay=60)
    assert values(
        deliver(job, [tick(1, "09:14:59", 1.0), tick(5, "09:16:00.9", None)]), "seq"
    ) == [1]
    on_time_tick = tick(4, "09:15", 2.0)
    late_ticks = [tick(2, "09:14:59.5", 3.0), tick(3, "09:14:59.9", 3.0)]
    job.end_input()
    assert values(
        deliver(job, [on_time_tick, on_time_tick, *late_ticks]), "seq", "copies"
    ) == [(1, 1), (4, 2), (5, 1)]
    assert (
        values(job.dropped(), "drop_reason", "n_rows") == [("overdue", 2)]
        and job.state().isEmpty()
    )


def test_feed_gaps_are_emitted_only_when_final(spark, store, deliver):
    job = FeedGapDetector(
        store,
        spark.createDataFrame(
            [("A", 1), ("B", 2)], "symbol string, instrument_token bigint"
        ),
    )

    def detect_gaps(*arrivals):
        gaps_df = deliver(
            job,
            [
                tick(seq, None, None, received, token=token)
                for seq, received, token in arrivals
            ],
        )
        return values(gaps_df, "symbol", "silent_from", "seconds", "resumed_seq")

    initial_arrivals = (
        (1, "2024-03-26 15:30", 1),
        (2, "09:14", 1),
        (3, "09:18", 1),
        (6, "09:21:00.5", 1),
        (7, "09:21:00.5", 1),
    )
    assert detect_gaps(*initial_arrivals, (9, "09:23", 9)) == []
    first_gap = ("A", at("09:18"), 180.25, 5)
    assert detect_gaps((5, "09:21:00.25", 1), (10, "15:31", 1)) == [first_gap]
    all_gaps = [
        first_gap,
        ("A", at("09:21:00.5"), 22_139.5, None),
        ("B", at("09:15"), 22_500, None),
    ]
    assert detect_gaps((4, "09:20", 1), (11, "15:34", 9)) == all_gaps
    assert values(job.dropped(), "drop_reason", "n_rows") == [("overdue", 1)]
    assert (
        job.state("symbols").filter("value IS NOT NULL").count() <= 3
        and job.state().count() == 1
    )


def test_price_is_crosschecked_after_both_feeds_advance_past_its_timestamp(
    spark, store, arrive, deliver
):
    future = dict(
        exch="NFO", token=70, symbol="A", option_type="XX", expiry_date="2024-03-28"
    )
    lookup_tables = table(spark, "instruments", [instrument(1, "A")]), table(
        spark, "contract_master", [future]
    )

    def run_crosscheck(ticks, arrivals):
        # Synthetic payload.
        payload = json.dumps({"t": "tf", "e": "NFO", "tk": "70", "lp": "10"})
        messages = [
            dict(msg_seq=seq, received_at=at(time), payload=payload)
            for seq, time in arrivals.items()
        ]
        return values(
            deliver(
                FeedCrosscheck(store, arrive("ticks", ticks), *lookup_tables), messages
            ),
            "msg_seq",
            "difference",
        )

    arrivals = {
        1: "09:15:19.9",
        2: "09:16:19.9",
        3: "09:16:19.900001",
        4: "09:17:30",
        5: "09:30",
    }
    assert run_crosscheck([tick(1, "09:15:19.9", 9.0)], arrivals) == []
    ticks = [
        tick(2, "09:15:19.9", 8.0),
        tick(3, "09:17:29", 7.0),
        tick(4, "09:17:30", 0.0),
        tick(5, "09:17:31", 6.0),
    ]
    expected = [(1, 2.0), (2, 2.0), (3, None), (4, 3.0)]
    assert (
        run_crosscheck([*ticks, ticks[0], tick(6, "09:25", 1.0, token=9)], {6: "09:31"})
        == expected
    )
    pending_df = FeedCrosscheck(store, arrive("ticks", []), *lookup_tables).state()
    assert values(pending_df.select("key.msg_seq")) == [5, 6]


def test_early_ticks_are_buffered_outside_state_store(spark, store, arrive, deliver):
    future = dict(
        exch="NFO", token=70, symbol="A", option_type="XX", expiry_date="2024-03-28"
    )
    lookup_tables = table(spark, "instruments", [instrument(1, "A")]), table(
        spark, "contract_master", [future]
    )
    ticks = [
        tick(seq, str(at("09:15") + timedelta(seconds=seq)), 1.0)
        for seq in range(3_600)
    ]
    job = FeedCrosscheck(store, arrive("ticks", ticks), *lookup_tables)

    def run_crosscheck(seq, time):
        # Synthetic payload.
        payload = json.dumps({"t": "tf", "e": "NFO", "tk": "70", "lp": "10"})
        return values(
            deliver(
                job, [dict(msg_seq=seq, received_at=at(time), payload=payload)] * 2
            ),
            "tick_seq",
        )

    job.end_input()
    assert run_crosscheck(1, "09:16:00.5") == [60]
    assert not Path(store.path("streams/feed_crosscheck/offsets/state")).exists()
    assert job.state().count() == 3_599

    job.end_input()
    assert run_crosscheck(2, "10:15:59") == [60, 3_599] and job.state().isEmpty()
