"""Test that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    build_desk_after_dip,
    instrument,
    read_stored_values,
    table,
    tick,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.cli import main
from tickloom.functions.clock import epoch_seconds
from tickloom.plans import RUN_DATE, streams, streams_sql
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs
from tickloom.strategy import universe
from tickloom.strategy.backtest import Backtest
from tickloom.strategy.settings import Settings
from tickloom.streaming import slices
from tickloom.streaming.crosscheck import FeedCrosscheck
from tickloom.streaming.feed import FeedDecoder, QuoteBook
from tickloom.streaming.finished_bars import FinishedBars
from tickloom.streaming.indicators import LiveIndicators
from tickloom.streaming.orders import OrderChanges
from tickloom.streaming.replay import replay
from tickloom.streaming.silences import FeedGapDetector
from tickloom.streaming.strategy import IntrabarStrategy, LiveStrategy
from tickloom.streaming.ticks import AtmChanges, LastPrices, LiveBars


def atm_changes(store, inputs):
    subscriptions = universe.filter_tradable(
        universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
    )
    return AtmChanges(store, subscriptions, inputs["contract_master"])


def finished_bars(store, inputs):
    return FinishedBars(store, inputs["instruments"])


def silences(store, inputs):
    return FeedGapDetector(
        store,
        universe.filter_tradable(
            universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
        ),
    )


def crosscheck(store, inputs):
    return FeedCrosscheck(
        store, inputs.stream("ticks"), inputs["instruments"], inputs["contract_master"]
    )


JOBS = {
    "silences": (silences, "seq", streams_sql.STREAM_FEED_SILENCES),
    "crosscheck": (crosscheck, "msg_seq", streams_sql.STREAM_FEED_CROSSCHECK),
    "bars": (
        lambda store, inputs: LiveBars(store, inputs["instruments"]),
        "seq",
        streams_sql.STREAM_TICK_BARS,
    ),
    "prices": (
        lambda store, inputs: LastPrices(store, inputs["instruments"]),
        "seq",
        streams_sql.STREAM_LAST_PRICE,
    ),
    "finished": (finished_bars, "seq", streams_sql.STREAM_FINISHED_BARS),
    "atm": (atm_changes, "seq", streams_sql.STREAM_ATM_CHANGES),
    "quotes": (
        lambda store, _: FeedDecoder(store),
        "msg_seq",
        streams_sql.STREAM_FEED_DECODE,
    ),
    "book": (
        lambda store, _: QuoteBook(store),
        "msg_seq",
        streams_sql.STREAM_QUOTE_BOOK,
    ),
    "orders": (
        lambda store, _: OrderChanges(store),
        "row_id",
        streams_sql.STREAM_ORDER_STATUS,
    ),
    "indicators": (
        lambda store, _: LiveIndicators(store),
        "ts",
        streams_sql.STREAM_INDICATORS,
    ),
    "strategy": (
        lambda store, inputs: LiveStrategy(store, inputs, RUN_DATE),
        "seq",
        streams_sql.LIVE_STRATEGY_STREAM,
    ),
}


def crash_once_after_writing(job, batch_ids):
    """Fail each given batch once, after its write but before the checkpoint commit, and restart the job."""
    pending = set(batch_ids)
    write_batch = job.write_batch
    catch_up = job.catch_up

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id in pending:
            pending.remove(batch_id)
            raise RuntimeError("crash staged by the test")

    def restart_until_done(stream):
        try:
            return catch_up(stream)
        except StreamingQueryException as error:
            assert "crash staged by the test" in str(error)
            return restart_until_done(stream)

    job.write_batch, job.catch_up = write_then_crash, restart_until_done
    return pending


def lose_last_commits(job, deliveries):
    """Simulate a crash in each query's last batch by deleting its latest commit, then restart the query.

    Delivery 0 loses both the checkpoint commit and the file sink's metadata entry, leaving uncommitted output files.
    Later deliveries lose only the checkpoint commit.
    """
    pending = set(deliveries)
    work_off = job.work_off
    catch_up = job.catch_up
    delivery_counter = count()

    def crash_and_restart(stage, logs):
        def list_commits():
            return {
                path
                for log in logs
                for path in Path(job.store.root.removeprefix("file:")).rglob(
                    f"{log}/[0-9]*"
                )
            }

        commits_before = list_commits()
        work_off(stage)
        new_commits = sorted(
            list_commits() - commits_before, key=lambda path: int(path.stem)
        )
        assert new_commits
        for path in {path.parent: path for path in new_commits}.values():
            path.unlink()
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        work_off(stage)

    def catch_up_with_crashes(stream):
        logs = (
            ["commits"]
            if (delivery_index := next(delivery_counter))
            else ["commits", "_spark_metadata"]
        )
        job.work_off = (
            partial(crash_and_restart, logs=logs)
            if delivery_index in pending
            else work_off
        )
        pending.discard(delivery_index)
        return catch_up(stream)

    job.catch_up = catch_up_with_crashes
    return pending


@pytest.fixture(scope="module")
def results_after_crashes(spark, small_data, run_side_by_side):
    def replay_with_crashes(name):
        make_job, order_col, _ = JOBS[name]
        inputs = Inputs(spark, small_data)
        job = make_job(Store.scratch(spark), inputs)
        pending = (
            crash_once_after_writing
            if hasattr(job, "write_batch")
            else lose_last_commits
        )(job, {0, 2})
        result = replay(
            job,
            inputs[job.source],
            epoch_seconds("ts") if order_col == "ts" else order_col,
            deliveries=3,
        )
        assert not pending
        return result.toArrow()

    return run_side_by_side(replay_with_crashes)


@pytest.mark.parametrize("name", JOBS)
def test_batching_and_crashes_do_not_change_result(
    results_after_crashes, small_data, name
):
    *_, reference_sql = JOBS[name]
    assert_same_rows(
        results_after_crashes[name].result(),
        run_duckdb_query(reference_sql, small_data),
    )


def test_very_late_tick_updates_existing_bar(spark, store, deliver):
    job = LiveBars(store, table(spark, "instruments", [instrument(1, "A")]))
    deliver(
        job,
        [
            tick(1, "09:15:10", 10.0),
            tick(2, "12:00", 11.0),
            tick(3, "12:00", 1.0, token=9),
        ],
    )
    bars = deliver(
        job, [tick(1, "09:15:10", 10.0), tick(4, "09:15:05", 8.0, received="15:00")]
    )
    assert values(bars, "ts", "open", "low", "close") == [
        (at("09:15"), 10, 8, 8),
        (at("12:00"), 11, 11, 11),
    ]
    assert read_stored_values(
        store, "live_dropped_ticks", "drop_reason", "n_ticks"
    ) == [("unknown_token", 1)]


def test_small_tick_batch_does_not_rewrite_bar_files(spark, store, small_data, deliver):
    job = LiveBars(store, Inputs(spark, small_data)["instruments"])
    recorded_ticks = pq.read_table(f"{small_data}/ticks.parquet").to_pylist()
    bars = deliver(job, recorded_ticks)
    old_files = set(bars.inputFiles())
    token = bars.first().instrument_token
    all_files = set(
        deliver(
            job, [tick(10**12, "09:30", 5.0, received="2024-03-27 15:00", token=token)]
        ).inputFiles()
    )
    assert old_files < all_files and len(all_files - old_files) == 1


def test_finished_bars_are_written_exactly_once_including_last_minute(
    spark, store, deliver
):
    def make_job():
        return FinishedBars(store, table(spark, "instruments", [instrument(1, "A")]))

    def ingest(ticks):
        return values(deliver(make_job(), ticks), "ts", "open", "close", "volume")

    assert (
        ingest(
            [tick(1, "09:15:10", 10.0, volume=100), tick(2, "09:16", 11.0, volume=130)]
        )
        == []
    )
    delayed = tick(3, "09:15:59", 12.0, "09:17:59", volume=120)
    late = tick(4, "09:15", 1.0, "09:17:59")
    first_bar = (at("09:15"), 10, 12, 120)
    assert ingest(
        [
            delayed,
            late,
            tick(5, "09:18", 1.0, token=9),
            tick(6, "09:18", 13.0, volume=125),
        ]
    ) == [first_bar]

    make_job().end_input()
    flushed_bars = [first_bar, (at("09:16"), 11, 11, 10), (at("09:18"), 13, 13, 0)]
    assert ingest([]) == flushed_bars
    make_job().end_input()
    resumed = [
        tick(7, "09:18:30", 1.0),
        tick(8, "09:19", 14.0, volume=150),
        tick(9, "2024-03-28 09:15", 9.0, volume=7),
    ]
    assert ingest(resumed) == [
        *flushed_bars,
        (at("09:19"), 14, 14, 20),
        (at("2024-03-28 09:15"), 9, 9, 7),
    ]
    dropped = values(make_job().dropped(), "drop_reason", "n_rows")
    assert dropped == [("bar_finished", 1), ("late", 1), ("unknown_token", 1)]


def test_poll_batch_writes_only_changed_orders(spark, store, deliver):
    def make_poll(row_id, order_id, status):
        return dict(row_id=row_id, nstordno=str(order_id), status=status)

    deliver(OrderChanges(store), [make_poll(i, i, "open") for i in range(500)])
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*.parquet")
    }
    changes = deliver(
        OrderChanges(store), [make_poll(500, 7, "OPEN"), make_poll(501, 8, "complete")]
    )
    assert values(
        changes.filter("row_id >= 500"), "nstordno", "change_no", "previous_status"
    ) == [("8", 2, "open")]
    written = [
        path
        for path in Path(store.root).rglob("*.parquet")
        if mtimes.get(path) != path.stat().st_mtime_ns
    ]
    assert sum(pq.read_metadata(path).num_rows for path in written) == 1


def test_feed_messages_are_routed_dropped_or_quarantined(spark, store, deliver):
    # Synthetic payloads; the last three are intentionally invalid.
    payloads = [
        '{"t":"tf","lp":"1.5"}',
        '{"t":"dk"}',
        '{"t":"ck"}',
        '{"t":"am"}',
        '{"t":"tf"',
        None,
    ]
    deliver(
        FeedDecoder(store),
        [dict(msg_seq=seq, payload=payload) for seq, payload in enumerate(payloads)],
    )
    assert store.table("quotes", "route").partitions() == [
        "depth_subscribe",
        "market_tick",
    ]
    quarantined = read_stored_values(
        store, "quarantined_messages", "msg_seq", "problem"
    )
    assert quarantined == [
        (3, "unknown_kind"),
        (4, "broken_payload"),
        (5, "broken_payload"),
    ]


def test_live_orders_are_written_incrementally(spark, store, deliver, tmp_path):
    inputs = Inputs(spark, build_desk_after_dip(tmp_path / "data"))

    def ingest(ticks):
        return values(
            deliver(LiveStrategy(store, inputs, RUN_DATE), ticks),
            "ts",
            "reason",
            "token",
            "qty",
        )

    assert ingest([tick(1, "09:15:05", 95.0), tick(2, "09:17:59", 1.0, token=9)]) == []
    on_time = tick(3, "09:15:59", 115.0, "09:17:59")
    too_late = tick(4, "09:15:59", 1.0, "09:17:59.001")
    entry = (at("09:15"), "Entry", 77, 100)
    assert ingest([on_time, too_late, tick(5, "09:18:02", 1.0, token=2)]) == [entry]
    # The symbol receives no more ticks; another instrument's tick triggers the end-of-day exit.
    assert ingest([tick(6, "15:28", 1.0, token=2)]) == [
        entry,
        (at("15:25"), "Day Exit", 77, 100),
    ]

    dropped = (
        spark.read.parquet(store.path("live_strategy_dropped_ticks"))
        .groupBy("reason")
        .sum("n_ticks")
    )
    assert values(dropped) == [("late", 1), ("unknown_token", 1), ("unwatched", 2)]
    assert read_stored_values(store, "live_strategy_events", "event", "stop") == [
        ("entry", 90),
        ("exit", 90),
    ]


def test_resumed_job_exits_with_original_entry_quantity(
    spark, store, deliver, tmp_path
):
    original_inputs = Inputs(spark, build_desk_after_dip(tmp_path / "morning"))
    deliver(
        LiveStrategy(store, original_inputs, RUN_DATE),
        [tick(1, "09:15", 110.0), tick(2, "09:20", 110.0)],
    )

    edited_inputs = Inputs(spark, build_desk_after_dip(tmp_path / "edited", lots="9"))
    with pytest.raises(ValueError, match="20_2_1"):
        LiveStrategy(store, edited_inputs, RUN_DATE, Settings(strike_deviation=3))
    orders = deliver(
        LiveStrategy(store, edited_inputs, RUN_DATE), [tick(3, "15:29", 110.0)]
    )
    assert values(orders, "action", "token", "qty") == [
        ("BUY", 77, 100),
        ("SELL", 77, 100),
    ]


def test_live_matches_backtest_with_custom_settings(spark, small_data, tmp_path):
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    with_ts = [row for row in tables["ticks"] if row["exchange_timestamp"]]
    on_time = [
        row
        for row in with_ts
        if abs(row["received_at"] - row["exchange_timestamp"]) <= timedelta(seconds=120)
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path / "data", **tables | {"ticks": on_time})
    )
    settings = Settings(7, 1.3, 2)
    backtest_orders = Backtest.prepare(inputs, RUN_DATE).orders(
        inputs["contract_master"], settings
    )
    live_orders = streams.live_strategy_stream(
        spark, small_data, settings=settings
    ).toArrow()
    assert live_orders.num_rows > 0
    assert_same_rows(
        live_orders, backtest_orders.filter(f"entry_ts >= '{RUN_DATE}'").toArrow()
    )


def test_ticks_before_run_date_are_only_used_for_warmup(spark, tmp_path):
    prices = {"2024-03-26 15:29:30": 80.0, "09:15": 120.0, "09:16": 85.0, "09:17": 70.0}
    ticks = [tick(seq, ts, price) for seq, (ts, price) in enumerate(prices.items())]
    data_dir = build_desk_after_dip(tmp_path / "data", ticks)
    orders = streams.live_strategy_stream(spark, data_dir)
    assert (at("09:17"), "SL HIT") in values(orders, "ts", "reason")
    assert_same_rows(
        orders.toArrow(), run_duckdb_query(streams_sql.LIVE_STRATEGY_STREAM, data_dir)
    )

    def run_command(*options):
        store = Store.scratch(spark)
        path_args = [
            "--data",
            data_dir,
            "--store",
            store.root,
            "--source",
            f"{data_dir}/ticks.*",
        ]
        main(["live-strategy", *path_args, "--run-date", "2024-03-27", *options])
        return store

    warmup_store = run_command("--finish", "--ticks-from", "2024-03-26")
    assert read_stored_values(
        warmup_store, "live_strategy_orders", *orders.columns
    ) == values(orders)
    default_store = run_command("--catch-up")
    assert read_stored_values(
        default_store, "live_strategy_dropped_ticks", "reason", "n_ticks"
    ) == [("before_start", 1)]


def test_only_valid_ticks_reach_python_and_partition_count_is_preserved(
    spark, store, tmp_path, monkeypatch, configure
):
    valid = [tick(1, "09:15", 110.0), tick(2, "09:16", 110.0)]
    invalid = [
        tick(3, "09:16", 1.0, token=2),
        tick(4, "09:16", 1.0, token=9),
        tick(5, "09:15", 1.0, "09:30"),
    ]
    inputs = Inputs(spark, build_desk_after_dip(tmp_path / "data", valid + invalid))
    combine = slices._combine

    def validate_and_combine(batches):
        batches = list(batches)
        if any(seq > 2 for batch in batches for seq in batch["seq"].to_pylist()):
            raise ValueError("an unusable tick reached Python")
        return combine(iter(batches))

    monkeypatch.setattr(slices, "_combine", validate_and_combine)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    configure("spark.sql.shuffle.partitions", num_partitions)
    assert (
        replay(
            LiveStrategy(store, inputs, RUN_DATE), inputs["ticks"], "seq", deliveries=1
        ).count()
        == 2
    )
    assert read_stored_values(store, "live_strategy_dropped_ticks", "reason") == [
        "late",
        "unknown_token",
        "unwatched",
    ]
    assert (
        len(
            list(
                Path(store.path("streams/live_strategy/offsets/state/0")).glob("[0-9]*")
            )
        )
        == num_partitions
    )


def test_intrabar_entry_and_stop_loss_trigger_within_minute(
    spark, store, deliver, tmp_path
):
    job = IntrabarStrategy(
        store, Inputs(spark, build_desk_after_dip(tmp_path / "data")), RUN_DATE
    )
    prices = {"09:15:05": 100.0, "09:15:10": 110.0, "09:15:20": 60.0, "09:15:30": 100.0}
    ticks = [
        tick(10 * seq, ts, price) for seq, (ts, price) in enumerate(prices.items())
    ]
    orders = deliver(job, [*ticks, tick(15, "09:16:02", 110.0, received="09:15:12")])
    assert values(orders, "ts", "reason", "token") == [
        (at("09:15:11"), "Entry", 77),
        (at("09:15:21"), "SL HIT", 77),
    ]


def test_intrabar_orders_are_paired_and_independent_of_batching(spark, small_data):
    inputs = Inputs(spark, small_data)
    single_batch_df, multi_batch_df = (
        replay(
            IntrabarStrategy(Store.scratch(spark), inputs, RUN_DATE),
            inputs["ticks"],
            "seq",
            deliveries,
        )
        for deliveries in (1, 4)
    )
    assert_same_rows(multi_batch_df.toArrow(), single_batch_df.toArrow(), tolerance=0)
    orders = single_batch_df.sort("symbol", "entry_ts", "action").collect()
    assert orders
    for buy, sell in zip(orders[::2], orders[1::2], strict=True):
        assert (buy.action, sell.action) == ("BUY", "SELL")
        assert (buy.entry_ts, buy.strike, buy.token, buy.qty) == (
            sell.entry_ts,
            sell.strike,
            sell.token,
            sell.qty,
        )
        assert buy.ts <= sell.ts <= buy.ts.replace(hour=15, minute=25, second=0)
