"""DuckDB SQL equivalents of the final tables produced by ``plans.streams``."""

from tickloom.plans.bars_sql import TICK_BARS, tick_bars_sql
from tickloom.plans.contracts_sql import MASTER_CROSSWALK
from tickloom.plans.feed_sql import QUOTES
from tickloom.plans.indicators_sql import INDICATOR_STORE_REFRESH
from tickloom.plans.shared_sql import RUN_DATE_LITERAL, floor_to_tick_sql
from tickloom.plans.strategy_sql import (
    SUBSCRIPTIONS_WITH_STRIKE_STEP,
    open_positions_sql,
    option_orders_sql,
)

_ON_TIME_TICKS = "(SELECT * FROM ticks WHERE abs(epoch_us(received_at) - epoch_us(exchange_timestamp)) <= 120000000)"

LIVE_STRATEGY_STREAM = f"SELECT * FROM ({option_orders_sql(_ON_TIME_TICKS)}) WHERE entry_ts >= {RUN_DATE_LITERAL}"

STREAM_OPEN_POSITIONS = f"""
    SELECT symbol, instrument_token, side, entry_ts, entry_price, stop, mark, price AS last_price,
           if(side = 'BUY', 1, -1) * (price - entry_price) AS points, session_date
    FROM ({open_positions_sql(_ON_TIME_TICKS)}) JOIN {SUBSCRIPTIONS_WITH_STRIKE_STEP} USING (symbol)
    JOIN (SELECT (received_at + INTERVAL 12 HOUR)::DATE AS session_date, max(received_at) AS clock
          FROM ticks GROUP BY ALL)
      ON clock >= ts + INTERVAL 3 MINUTE AND clock < exit_ts + to_minutes(if(reason = 'Day Exit', 2, 3))
    WHERE entry_ts >= {RUN_DATE_LITERAL}"""

STREAM_ORDERED_TICKS = "SELECT *, count(*) AS copies FROM ticks GROUP BY ALL"

STREAM_FEED_SILENCES = f"""
    WITH timely AS (SELECT * FROM ticks WHERE received_at::TIME >= '09:15' AND received_at::TIME < '15:30'),
    instants AS (
        SELECT symbol, instrument_token, received_at AS instant, seq
        FROM timely JOIN {SUBSCRIPTIONS_WITH_STRIKE_STEP} USING (instrument_token)
        UNION ALL
        SELECT symbol, instrument_token, day + unnest([TIME '09:15', TIME '15:30']), NULL
        FROM {SUBSCRIPTIONS_WITH_STRIKE_STEP}, (SELECT DISTINCT received_at::DATE AS day FROM timely))
    SELECT symbol, lag(instant) OVER (PARTITION BY symbol, instant::DATE ORDER BY instant) AS silent_from,
           instant AS silent_until, instrument_token, epoch_us(instant - silent_from) / 1e6 AS seconds, resumed_seq
    FROM (SELECT symbol, instrument_token, instant, min(seq) AS resumed_seq FROM instants GROUP BY ALL)
    QUALIFY seconds > 180"""

STREAM_FEED_CROSSCHECK = f"""
    SELECT msg_seq, q.received_at, c.token, c.instrument_token, ltp, seq AS tick_seq, last_price AS tick_price,
           ltp - last_price AS difference
    FROM {QUOTES} q JOIN ({MASTER_CROSSWALK}) c ON q.token = c.token::VARCHAR
    LEFT JOIN (SELECT * FROM ticks WHERE last_price > 0) t ON t.instrument_token = c.instrument_token
     AND t.received_at BETWEEN q.received_at - INTERVAL 60 SECOND AND q.received_at
    WHERE exchange = 'NFO' AND ltp IS NOT NULL AND c.instrument_token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_seq ORDER BY seq DESC) = 1"""

STREAM_TICK_BARS = TICK_BARS

STREAM_FINISHED_BARS = f"""
    SELECT instrument_token, ts, open, high, low, close,
           greatest(volume - coalesce(max(volume) OVER earlier, 0), 0) AS volume
    FROM ({tick_bars_sql(_ON_TIME_TICKS)})
    WINDOW earlier AS (
        PARTITION BY instrument_token, ts::DATE ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

STREAM_LAST_PRICE = f"""
    SELECT instrument_token, tradingsymbol, {floor_to_tick_sql("last_price")} AS ltp, seq, exchange_timestamp
    FROM ticks JOIN instruments USING (instrument_token) WHERE last_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY seq DESC) = 1"""

STREAM_ATM_CHANGES = f"""
    SELECT symbol, seq, received_at, round(step * round_even({floor_to_tick_sql("last_price")} / step, 0), 2) AS atm_strike,
           lag(atm_strike) OVER (PARTITION BY symbol ORDER BY seq) AS previous_strike
    FROM (SELECT DISTINCT * FROM ticks) JOIN {SUBSCRIPTIONS_WITH_STRIKE_STEP} USING (instrument_token)
    WHERE last_price > 0 AND step > 0 QUALIFY atm_strike IS DISTINCT FROM previous_strike"""

STREAM_INDICATORS = f"SELECT instrument_token, ts, ema, rsi, atr, line, direction FROM ({INDICATOR_STORE_REFRESH})"

STREAM_FEED_DECODE = f"SELECT * EXCLUDE (received_at) FROM {QUOTES}"

STREAM_QUOTE_BOOK = f"""
    SELECT exchange, token, arg_max(symbol_name, msg_seq) AS symbol_name, arg_max(feed_time, msg_seq) AS feed_time,
           arg_max(ltp, msg_seq) AS ltp, arg_max(open, msg_seq) AS open, arg_max(high, msg_seq) AS high,
           arg_max(low, msg_seq) AS low, arg_max(close, msg_seq) AS close, arg_max(volume, msg_seq) AS volume,
           arg_max(oi, msg_seq) AS oi, count(*) AS n_messages, max(msg_seq) AS last_seq
    FROM {QUOTES} WHERE exchange IS NOT NULL AND token IS NOT NULL GROUP BY exchange, token"""

STREAM_ORDER_STATUS = """
    WITH changes AS (
        SELECT *, lag(status) OVER polls AS previous_status
        FROM (SELECT nstordno, row_id, polled_at, user_id, lower(status) AS status, fillshares FROM order_book)
        WINDOW polls AS (PARTITION BY nstordno ORDER BY row_id)
        QUALIFY row_number() OVER polls = 1 OR status IS DISTINCT FROM previous_status
             OR fillshares IS DISTINCT FROM lag(fillshares) OVER polls)
    SELECT nstordno, (row_number() OVER (PARTITION BY nstordno ORDER BY row_id))::INT AS change_no, row_id, polled_at,
           user_id, status, previous_status, fillshares
    FROM changes"""
