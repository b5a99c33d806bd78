"""Builders for small synthetic test inputs."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import Store


def at(text: str) -> datetime:
    """Parse a full ISO timestamp, or a time such as '09:15' on the run date."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-27 {text}")


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def bar(
    ts: str | datetime, open=None, high=None, low=None, close=None, volume=None, token=1
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    return dict(
        instrument_token=token,
        ts=ts,
        open=open,
        high=high,
        low=low,
        close=close,
        volume=volume,
    )


def tick(
    seq: int,
    exchange_ts: str | None,
    price: float | None,
    received=None,
    volume=None,
    token=1,
) -> dict:
    timestamps = {
        "received_at": at(received or exchange_ts),
        "exchange_timestamp": exchange_ts and at(exchange_ts),
    }
    return dict(
        seq=seq, instrument_token=token, last_price=price, volume=volume, **timestamps
    )


def instrument(
    token: int, name: str, kind="FUT", expiry="2024-03-28", strike=0.0
) -> dict:
    segment = "NFO-FUT" if kind == "FUT" else "NFO-OPT"
    terms = dict(
        name=name, instrument_type=kind, expiry=at(expiry).date(), strike=strike
    )
    return dict(
        instrument_token=token,
        exchange="NFO",
        segment=segment,
        tradingsymbol=f"{name}{kind}",
        **terms,
    )


def random_bars(
    count: int, token: int = 1, per_day: int = 50, flat: range = range(0)
) -> list[dict]:
    """Generate bars from a random walk in tick-size steps. The price is constant for bar indices in ``flat``."""
    rng, price, bars = np.random.default_rng(token), 100.0, []
    for i in range(count):
        ts = at("2024-01-01 09:15") + timedelta(days=i // per_day, minutes=i % per_day)
        moves = np.zeros(4) if i in flat else rng.integers(-8, 9, 4) * 0.05
        prices = [round(price + move, 2) for move in np.cumsum(moves).tolist()]
        bars.append(
            bar(
                ts,
                prices[0],
                max(prices),
                min(prices),
                prices[-1],
                int(rng.integers(0, 500)),
                token,
            )
        )
        price = prices[-1]
    return bars


def build_desk_after_dip(data_dir, ticks=(), lots="2"):
    """Write inputs for one symbol whose last candle is bearish and breaks the lower band. A close above 101 buys."""
    flat_timestamps = [at("2024-03-26 15:00") + timedelta(minutes=i) for i in range(29)]
    call_option = dict(
        exch="NFO",
        symbol="NIFTY",
        option_type="CE",
        strike_price=150.0,
        expiry_date="2024-03-28",
    )
    return write_tables(
        data_dir,
        ticks=list(ticks),
        watchlist=[dict(line_no=1, symbol="NIFTY", lots=lots)],
        instruments=[instrument(1, "NIFTY"), instrument(2, "RELIANCE")],
        contract_master=[dict(call_option, token=77, lot_size=50)],
        minute_bars=[bar(ts, 100, 100, 100, 100) for ts in flat_timestamps]
        + [bar("2024-03-26 15:29", 100, 101, 90, 91)],
    )


def read_stored_values(store: Store, table_name: str, *columns: str) -> list:
    """Read a table from the store and collect it with ``values``."""
    return values(store.table(table_name).read(), *columns)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if only one column is selected."""
    selected_df = df.select(*(columns or df.columns))
    rows = sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows
