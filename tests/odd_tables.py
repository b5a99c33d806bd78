"""Sample tables extended with edge-case rows. All added rows are synthetic, and many are deliberately malformed."""

from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import build_arrow_table, at, bar, instrument, tick
from tickloom.sources.schemas import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " pad ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    "\ufeffmarked",
    "#hash",
    "ÄÖ€",
    None,
]
EXPIRY = date(2024, 3, 28)
_LATE_ARRIVAL_TS = "2024-03-28 20:00"
_FIRST_ID = 10**15


def _assign_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    return [{id_column: _FIRST_ID + i, **defaults, **row} for i, row in enumerate(rows)]


def _market_rows() -> dict[str, list[dict]]:
    candle = dict(
        exchange="MCX",
        symbol="ODD",
        resolution="minute",
        open="1",
        high=" 2 ",
        low="-0.5",
        close="1.5",
    )
    timestamps = [
        "2024-03-10 02:30:00.0",
        "2024-03-21 23:29:59xy",
        "2024-03-23 10:00:00.0",
        "2024-03-26 09:07:00.0",
        "x",
    ]
    return {
        "ticks": [
            tick(_FIRST_ID, "2024-03-28 09:15", 1.15, _LATE_ARRIVAL_TS),
            tick(_FIRST_ID + 1, "2024-03-28 09:14:59", 9.0, _LATE_ARRIVAL_TS, volume=7),
            tick(
                _FIRST_ID + 2, "2024-03-29 00:00:30", -2.3, _LATE_ARRIVAL_TS, volume=-4
            ),
            tick(_FIRST_ID + 3, None, 0.0, _LATE_ARRIVAL_TS),
            tick(_FIRST_ID + 4, _LATE_ARRIVAL_TS, None, volume=9),
        ],
        "minute_bars": [
            bar("2024-03-09 23:59", 5.0, 6.0, 4.0, 5.0, 0),
            bar("2024-03-10 02:30", 5.0, 4.0, 6.0, 7.0, 3),
            bar("2024-03-11 09:15", None, 9.0, 1.0, 2.0, 5),
            bar("2024-03-12 09:15", 3.0, None, None, None, 5),
            bar("2024-03-12 09:30", None, 4.0, 2.0, None),
            bar("2024-03-12 15:29", -1.0, 0.0, -2.0, -1.5, 1),
        ],
        "raw_candles": _assign_ids(
            "row_id",
            [
                {"date_time": ts, "exchange": exchange}
                for ts in timestamps
                for exchange in ("MCX", "", None)
            ]
            + [
                {"date_time": timestamps[3], "close": "1e2"},
                {"date_time": "2024-03-26", "resolution": "week"},
            ]
            + [
                {
                    "date_time": "2024-03-28",
                    "resolution": "day",
                    "exchange": "NSE",
                    "symbol": "RELIANCE",
                }
            ],
            **candle,
        ),
        "feed_messages": _assign_ids(
            "msg_seq",
            [
                {
                    "payload": '{"t":"tf","e":"","tk":"01","lp":"1e3","v":"-7.9","ft":"-1","Z":null,"LP":"2","é":"x"}'
                },
                {
                    "payload": '{"t":"dk","e":"","tk":"01","ft":"1.5","v":"99999999999999999999","oi":"-0.5"}'
                },
                *(
                    {"payload": text}
                    for text in (
                        '{"t":"tf"} x',
                        "{'t':'tf'}",
                        '[{"t":"tf"}]',
                        '{"T":"tf"}',
                        "{}",
                    )
                ),
            ],
            received_at=at(_LATE_ARRIVAL_TS),
        ),
    }


def _contract_rows() -> dict[str, list[dict]]:
    option = dict(
        exch="NFO",
        instrument_type="OPTIDX",
        option_type="CE",
        expiry_date=str(EXPIRY),
        lot_size=1,
    )
    strikes = [0.0, -1.0, 0.004, 0.29, 1.15, 2e9, None]
    names = ["ODD", "PEACE", None]
    return {
        "instruments": [instrument(1, "ODD"), instrument(2, "ODD")]
        + [
            instrument(10 + n, "ODD", "CE", strike=strike)
            for n, strike in enumerate(strikes)
        ],
        "watchlist": _assign_ids(
            "line_no",
            [{"symbol": text} for text in EDGE_CASE_TEXTS]
            + [{"symbol": "ODD", "lots": "03.9"}],
            lots="1\n",
        ),
        "contract_master": _assign_ids(
            "token",
            [
                {"symbol": text, "trading_symbol": text, "strike_price": 0.001}
                for text in EDGE_CASE_TEXTS
            ]
            + [
                {"symbol": "ODD", "strike_price": s, "option_type": t}
                for s, t in product(strikes, ["PE", None, ""])
            ]
            + [
                {"symbol": "ODD", "exch": code}
                for code in ("", "N/A", "a=b", "ÄÖÜ", "X" * 300, "INDICES", "CDS")
            ],
            **option,
        ),
        "scrip_master": [
            dict(
                trading_symbol=f"{name}PE",
                exchange=exchange,
                instrument="OPTFUT",
                name=name,
                strike_price=strike,
            )
            | {"expiry_date": expiry}
            for name, exchange, strike, expiry in product(
                names, ["NFO", "MFO", ""], strikes, [str(EXPIRY), "", " "]
            )
        ]
        + [{"trading_symbol": text or "", "name": text} for text in EDGE_CASE_TEXTS],
        "lookup_requests": _assign_ids(
            "request_id",
            [
                dict(
                    kind=kind,
                    name=name,
                    expiry=expiry,
                    strike=strike,
                    opt_type=option_type,
                    is_fut=is_future,
                )
                for kind, name, expiry, strike, option_type, is_future in product(
                    ["derivative", "resolve", "band", "atm", "symbol"],
                    [*names, ""],
                    [EXPIRY, None],
                    [0.0, 1.15, None],
                    ["CE", "PE", "FUT", None],
                    [False, None],
                )
            ]
            + [
                {
                    "kind": "combo",
                    "combo": dict(
                        names=["ODD", None, "ODD"],
                        expiries=[EXPIRY],
                        strikes=combo_strikes,
                    ),
                }
                for combo_strikes in (strikes + strikes, [], None)
            ],
            **dict(
                exchange="NFO",
                price=0.015,
                deviation=30,
                strike_low=-1e300,
                strike_high=1e300,
            ),
        ),
    }


def _account_rows() -> dict[str, list[dict]]:
    bodies = [
        '[{"Netqty":"-0"},{},{"Netqty":"1.0","net":""}]',
        "[{},null]",
        "[{}] x",
        '{"stat":null}',
        "{}",
        '"[]"',
    ]
    bodies += [
        f'{{"exchEnabled":"{segments}"}}' for segments in ("", "|", "_x", "a_b_c|_d| e")
    ]
    polls = [
        (None, None),
        ("", None),
        ("OPEN", "0"),
        ("open", "0"),
        ("Complete", ""),
        (None, None),
        (None, None),
    ]
    return {
        "account_responses": _assign_ids(
            "response_id",
            [
                {"endpoint": endpoint, "body": body}
                for endpoint, body in product(["positions", "funds", "profile"], bodies)
            ],
            fetched_at=at(_LATE_ARRIVAL_TS),
            account_id="odd",
        ),
        "order_book": _assign_ids(
            "row_id",
            [
                {"status": status, "fillshares": filled_qty}
                for status, filled_qty in polls
            ],
            **dict(polled_at=at(_LATE_ARRIVAL_TS), nstordno="", user_id="odd", sym=""),
        ),
    }


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    rows_by_table = {**_market_rows(), **_contract_rows(), **_account_rows()}
    for name in SCHEMAS:
        edge_cases = build_arrow_table(name, rows_by_table.get(name, []))
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
