"""Test state store usage in streaming jobs: batch cost scales with the changes, and expired state is evicted."""

import gc
import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from time import sleep

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    build_desk_after_dip,
    instrument,
    table,
    tick,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.jobs.strategy_runs import read_orders_for_date, queue_orders
from tickloom.plans import RUN_DATE, streams_sql
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.tables import Inputs
from tickloom.streaming.feed import FeedDecoder, QuoteBook
from tickloom.streaming.finished_bars import FinishedBars
from tickloom.streaming.job import read_state
from tickloom.streaming.orders import OrderChanges
from tickloom.streaming.strategy import (
    IntrabarStrategy,
    LiveStrategy,
    _trade_instrument,
    read_open_positions,
)
from tickloom.streaming.ticks import LastPrices

# Spark compacts a commit log every ten batches. Each batch takes about a second, so longer runs are opt-in.
BATCHES = int(os.environ.get("STREAM_TEST_BATCHES", "50"))


def last_prices(store):
    return LastPrices(
        store,
        store.spark.range(100_000).selectExpr(
            "id AS instrument_token", "'A' AS tradingsymbol"
        ),
    )


def price_tick(seq, token, price):
    return tick(seq, "09:15", price, token=token)


def price_message(seq, token, price):
    return dict(
        msg_seq=seq,
        payload=json.dumps({"t": "tf", "e": "NFO", "tk": str(token), "lp": str(price)}),
    )


def get_data_file_mtimes(store, table_name):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.path(table_name)).rglob("*.parquet")
    }


def corrupt_files(paths):
    """Overwrite the files with invalid Parquet so that any read of them fails."""
    for path in paths:
        path.write_bytes(b"no longer Parquet")


@pytest.mark.parametrize(
    "make_job, update", [(last_prices, price_tick), (QuoteBook, price_message)]
)
def test_only_changed_keys_are_written_after_restart(
    store, deliver, monkeypatch, make_job, update
):
    deliver(
        job := make_job(store),
        [update(10 + token, token, 1.0) for token in range(100_000)],
    )
    before = get_data_file_mtimes(store, job.name)
    state_dir = Path(store.path(f"streams/{job.name}/offsets/state"))
    initial_state_bytes = sum(path.stat().st_size for path in state_dir.rglob("*.*"))

    monkeypatch.delattr(FileSystem, "children")
    monkeypatch.delattr(FileSystem, "file_sizes")
    df = deliver(
        make_job(store),
        [update(10**6 + token, token, 2.0) for token in range(10)]
        + [update(1, 3, 9.0)],
    )
    assert values(df.groupBy("ltp").count()) == [(1.0, 99_990), (2.0, 10)]
    after = get_data_file_mtimes(store, job.name)
    assert before.items() < after.items()
    assert sum(pq.read_metadata(path).num_rows for path in after.keys() - before) == 10
    assert (
        sum(path.stat().st_size for path in state_dir.rglob("*.*"))
        < 1.02 * initial_state_bytes
    )
    assert values(job.changed_since(0), "ltp", "batch") == [(2.0, 1)] * 10


def test_compaction_limits_slot_count_and_keeps_latest_rows(store, arrive, configure):
    configure("spark.sql.shuffle.partitions", 2)
    job, expected = last_prices(store), {}
    job.slots_per_level = 2
    for batch in range(11):
        expected |= {batch: float(batch), batch // 3: float(batch)}
        stream = arrive(
            "ticks",
            [price_tick(100 * batch + n, n, float(batch)) for n in (batch, batch // 3)],
            1,
        )
    assert (
        dict(values(job.catch_up(stream).result(), "instrument_token", "ltp"))
        == expected
    )
    assert len(store.table(job.name, "slot").partitions()) == 7


def test_order_changes_are_detected_from_state_without_reading_the_log(store, arrive):
    def make_poll(row_id, order_no, status, day):
        return dict(
            row_id=row_id,
            nstordno=order_no,
            status=status,
            polled_at=at(f"2024-03-{day} 10:00"),
        )

    # One order is a hot key whose polls span several row_id ranges.
    hot_polls = [
        make_poll(1_000 * n, "busy", "open" if n != 150 else None, 27)
        for n in range(300)
    ]
    df = (
        OrderChanges(store)
        .catch_up(
            arrive("order_book", [*hot_polls[::-1], make_poll(1, "quiet", "open", 27)])
        )
        .result()
    )
    assert values(df, "row_id", "change_no") == [
        (0, 1),
        (1, 1),
        (150_000, 2),
        (151_000, 3),
    ]

    corrupt_files(get_data_file_mtimes(store, "order_changes"))
    later_polls = [
        hot_polls[150],
        make_poll(10**6, "busy", "OPEN", 28),
        make_poll(10**6 + 1, "quiet", "cancelled", 28),
    ]
    OrderChanges(store).catch_up(arrive("order_book", later_polls))
    log_df = store.table("order_changes").read(
        f"{OrderChanges.schema}, session_date date"
    )
    assert values(
        log_df.where("session_date = '2024-03-28'"), "nstordno", "previous_status"
    ) == [("quiet", "open")]


@pytest.mark.parametrize(
    "files_per_batch", [None, 1], ids=["one batch", "a batch per day"]
)
def test_idle_orders_are_evicted_regardless_of_batching(
    store, arrive, configure, files_per_batch
):
    configure("spark.sql.shuffle.partitions", 2)
    days_polled = {
        "working": range(1, 7),
        "gone": [1],
        "just in time": [1, 3, 5],
        "reused": [1, 4],
        "evicted": [1, 6],
    }
    polls = [
        dict(
            row_id=10 * day + index,
            nstordno=order_no,
            status="open",
            polled_at=at(f"2024-03-0{day} 10:00"),
        )
        for index, (order_no, days) in enumerate(days_polled.items())
        for day in days
    ]
    for day in range(1, 7):
        stream = arrive(
            "order_book",
            [poll for poll in polls if poll["polled_at"].day == day],
            files_per_batch,
        )
    job = OrderChanges(store, idle_days=2).catch_up(stream)
    expected = [(row_id, 1, None) for row_id in (10, 11, 12, 13, 14, 43, 64)]
    assert values(job.result(), "row_id", "change_no", "previous_status") == expected
    assert values(job.state().select("key.*")) == sorted(days_polled.keys() - {"gone"})

    # Duplicates of old polls must not recreate state for an evicted order.
    resumed_job = OrderChanges(store, idle_days=2).catch_up(arrive("order_book", polls))
    assert (
        resumed_job.result().count() == len(expected)
        and resumed_job.state().count() == 4
    )


def test_bucketed_state_tracks_changes_per_order(store, deliver):
    def make_polls(start, order_nos, status):
        return [
            dict(
                row_id=(start + order_no) << 20, nstordno=f"N{order_no}", status=status
            )
            for order_no in order_nos
        ]

    deliver(OrderChanges(store), make_polls(0, range(10_000), "open"))
    job = OrderChanges(store)
    changes_df = deliver(
        job,
        make_polls(10_000, range(100), "OPEN")
        + make_polls(20_000, range(0, 100, 2), None),
    )
    counts_df = changes_df.groupBy("change_no", "status", "previous_status").count()
    assert values(counts_df) == [(1, "open", None, 10_000), (2, None, "open", 50)]
    assert (
        job.state().count() == 10_000 and read_state(store, job.name).count() <= 2_048
    )


def test_quotes_are_partitioned_by_route_and_date_across_batches(store, arrive):
    for seq in range(6):
        message = price_message(seq, 1, 5.0) | {
            "received_at": at(f"2024-03-{27 + seq // 3} 10:00")
        }
        stream = arrive("feed_messages", [message], files_per_batch=1)
    assert values(FeedDecoder(store).catch_up(stream).result(), "msg_seq") == list(
        range(6)
    )
    first_partition, second_partition = sorted(
        {path.parent for path in get_data_file_mtimes(store, "quotes")}
    )
    assert second_partition.match("quotes/route=market_tick/session_date=2024-03-28")

    corrupt_files(
        [*first_partition.glob("*.parquet"), second_partition / "part-stray.parquet"]
    )
    quotes_df = store.table("quotes").read(f"{FeedDecoder.schema}, session_date date")
    assert values(quotes_df.where("session_date = '2024-03-28'"), "msg_seq") == [
        3,
        4,
        5,
    ]


def test_finished_bars_and_past_days_are_evicted_from_state(spark, store, deliver):
    job = FinishedBars(
        store, table(spark, "instruments", [instrument(1, "A"), instrument(2, "B")])
    )
    timestamps = [str(at("09:15") + timedelta(minutes=minute)) for minute in range(300)]
    ticks = [
        tick(2 * n + token, ts, 5.0, volume=n, token=token)
        for n, ts in enumerate(timestamps)
        for token in (1, 2)
    ]
    assert deliver(job, ticks).count() == 2 * 297
    assert (job.state().count(), job.state("volumes").count()) == (2 * 3, 2)

    # A tick that produces no bar still advances the watermark.
    bars_df = deliver(
        job,
        [
            tick(900, "2024-03-28 09:15", 6.0, volume=4),
            tick(901, None, None, "2024-03-28 09:18"),
        ],
    )
    assert values(bars_df.groupBy("volume").count()) == [(0, 2), (1, 598), (4, 1)]
    assert job.state().isEmpty() and values(job.state("volumes").select("key.*")) == [
        (1, date(2024, 3, 28))
    ]


@pytest.mark.parametrize(
    "strategy, entered", [(LiveStrategy, "09:15"), (IntrabarStrategy, "09:15:01")]
)
def test_positions_are_read_from_state_until_futures_expiry(
    spark, store, deliver, tmp_path, strategy, entered
):
    job = strategy(
        store, Inputs(spark, build_desk_after_dip(tmp_path / "data")), RUN_DATE
    )
    assert read_open_positions(store, job.name).isEmpty()
    deliver(
        job,
        [
            tick(1, "09:15", 110.0),
            tick(2, "09:16", 112.0),
            tick(3, "09:19", 1.0, token=2),
        ],
    )
    (position,) = read_open_positions(store, job.name).drop("mark").collect()
    assert position == ("NIFTY", 1, "BUY", at(entered), 110, 90, 112, 2)

    assert deliver(job, [tick(4, "2024-04-02 23:59", 1.0, token=2)]).count() == 2
    assert read_open_positions(store, job.name).isEmpty() and job.state().count() == 1
    assert deliver(job, [tick(5, "2024-04-03 00:00", 1.0, token=2)]).count() == 2
    assert job.state().isEmpty()


@pytest.mark.parametrize("strategy", [LiveStrategy, IntrabarStrategy])
def test_idle_instruments_do_not_leak_worker_memory(
    spark, store, deliver, tmp_path, configure, monkeypatch, strategy
):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    tokens = range(1, 201)
    data_dir = write_tables(
        tmp_path / "data",
        watchlist=[
            dict(line_no=token, symbol=f"S{token}", lots="1") for token in tokens
        ],
        instruments=[
            instrument(999, "RELIANCE"),
            *(instrument(token, f"S{token}") for token in tokens),
        ],
    )

    def trade_with_leak_check(key, frames, state, new_trader):
        if (
            key[0] % 50 == 0
            and (
                pdf_count := sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            )
            > 40
        ):
            raise MemoryError(f"the worker holds {pdf_count} tables")
        yield from _trade_instrument(key, frames, state, new_trader)

    monkeypatch.setattr(
        "tickloom.streaming.strategy._trade_instrument", trade_with_leak_check
    )
    job = strategy(store, Inputs(spark, data_dir), RUN_DATE)
    assert deliver(
        job, [tick(token, "09:15", 100.0, token=token) for token in tokens]
    ).isEmpty()
    assert job.state().count() == len(tokens)
    # Another instrument's tick advances the watermark, so all traders time out and are evicted in one batch.
    assert deliver(job, [tick(999, "2024-04-03 00:00", 1.0, token=999)]).isEmpty()
    assert (
        job.state().isEmpty()
        and store.table(f"{job.name}_events").read("event string").isEmpty()
    )


def test_orders_are_written_exactly_once_across_batches_and_crash(
    spark, store, arrive, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    timestamps = [
        at(f"2024-03-{day} 09:15") + timedelta(minutes=n)
        for day in (27, 28)
        for n in range(BATCHES // 2)
    ]
    price_cycle = [100.0] * 21 + [70.0, 100.0, 120.0, 100.0]
    ticks = [
        tick(seq, str(ts), price_cycle[seq % 25]) for seq, ts in enumerate(timestamps)
    ]
    data_dir = build_desk_after_dip(tmp_path / "data", ticks)
    *_, stream = (arrive("ticks", [record], files_per_batch=1) for record in ticks)
    job = LiveStrategy(store, Inputs(spark, data_dir), RUN_DATE)

    # Simulate a crash by stopping the live job's three queries at an arbitrary point in their processing.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, stream)
        offsets_dir = Path(store.path("streams/live_strategy/offsets/offsets"))
        while not future.done() and not (offsets_dir / str(2 * BATCHES // 3)).exists():
            sleep(0.05)
        for query in spark.streams.active:
            query.stop()
    job.catch_up(stream).end_input()
    expected = run_duckdb_query(streams_sql.LIVE_STRATEGY_STREAM, data_dir)
    assert expected.num_rows >= BATCHES // 12
    assert_same_rows(job.catch_up(stream).result().toArrow(), expected)

    # Readers use the commit log, so they skip other days' files and uncommitted files in the requested partition.
    day2_files = [
        path
        for path in get_data_file_mtimes(store, "live_strategy_orders")
        if "2024-03-28" in str(path)
    ]
    corrupt_files(
        [
            *day2_files,
            Path(
                store.path(
                    "live_strategy_orders/session_date=2024-03-27/part-stray.parquet"
                )
            ),
        ]
    )
    day1_ts = [ts for ts in expected["ts"].to_pylist() if ts.date() == RUN_DATE]
    assert day2_files and values(
        read_orders_for_date(store, RUN_DATE, "live_strategy_orders"), "ts"
    ) == sorted(day1_ts)
    assert queue_orders(
        store, "account", RUN_DATE, "live_strategy_orders"
    ).count() == len(day1_ts)
