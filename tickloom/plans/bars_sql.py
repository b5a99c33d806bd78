"""DuckDB SQL reference implementations of the queries in ``plans.bars``."""

from tickloom.plans.shared_sql import (
    PRICES_NOT_NULL,
    DISTINCT_BARS,
    RUN_DATE_LITERAL,
    parse_decimal_sql,
    floor_to_tick_sql,
    parse_iso_date_sql,
    parse_strict_timestamp_sql,
)

_BAR_AGGREGATES = """
    arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
    coalesce(sum(volume), 0)::BIGINT AS volume"""

_IN_SESSION = """
    CASE WHEN exchange IN ('NSE', 'NFO') THEN ts::TIME >= '09:15' AND ts::TIME < '15:30'
         WHEN exchange = 'MCX' THEN ts::TIME >= '09:00' AND ts::TIME < '23:30' ELSE true END"""


def tick_bars_sql(ticks_relation: str) -> str:
    return f"""
    SELECT instrument_token, date_trunc('minute', exchange_timestamp) AS ts, tradingsymbol,
           arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close,
           coalesce(max(volume), 0) AS volume
    FROM (SELECT *, {floor_to_tick_sql("last_price")} AS price FROM {ticks_relation}) JOIN instruments USING (instrument_token)
    WHERE price IS NOT NULL AND exchange_timestamp >= received_at::DATE + TIME '09:15'
    GROUP BY ALL"""


TICK_BARS = tick_bars_sql("ticks")

TICK_TRADED_VOLUME = """
    WITH minutes AS (
        SELECT instrument_token, date_trunc('minute', exchange_timestamp) AS ts, max(volume) AS volume
        FROM ticks WHERE volume IS NOT NULL AND exchange_timestamp >= received_at::DATE + TIME '09:15'
        GROUP BY ALL),
    totals AS (
        SELECT instrument_token, ts,
               max(volume) OVER (PARTITION BY instrument_token, ts::DATE ORDER BY ts) AS day_volume
        FROM minutes)
    SELECT *, day_volume - lag(day_volume, 1, 0) OVER (PARTITION BY instrument_token, ts::DATE ORDER BY ts) AS traded
    FROM totals"""

RESAMPLE_BARS = f"""
    WITH anchored AS (
        SELECT *, min(session_date) OVER (PARTITION BY instrument_token) + to_minutes(shift) AS anchor
        FROM (SELECT *, unnest([5, 7, 60]) AS period_minutes, unnest([0, 0, 15]) AS shift FROM {DISTINCT_BARS})),
    bins AS (
        SELECT instrument_token, period_minutes, time_bucket(to_minutes(period_minutes), ts, anchor) AS bin,
               {_BAR_AGGREGATES}
        FROM anchored GROUP BY ALL)
    SELECT * RENAME (bin AS ts) FROM bins WHERE {PRICES_NOT_NULL}"""

DAILY_BARS = f"""
    SELECT * FROM (SELECT instrument_token, session_date, {_BAR_AGGREGATES} FROM {DISTINCT_BARS} GROUP BY ALL)
    WHERE {PRICES_NOT_NULL}"""

OPENING_RANGE = f"""
    SELECT instrument_token, session_date, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY ts) AS close, session_date + TIME '09:30' AS range_end
    FROM {DISTINCT_BARS} WHERE ts::TIME BETWEEN '09:15' AND '09:30' GROUP BY ALL"""

OPENING_RANGE_BREAKOUTS = f"""
    WITH ranges AS (
        SELECT instrument_token, session_date, high AS range_high, low AS range_low
        FROM ({OPENING_RANGE}) WHERE high IS NOT NULL AND low IS NOT NULL),
    later AS (SELECT * FROM {DISTINCT_BARS} WHERE close IS NOT NULL AND ts::TIME > '09:30' AND ts::TIME < '15:30'),
    breakouts AS (
        SELECT instrument_token, session_date, if(close > range_high, 'up', 'down') AS direction,
               ts AS breakout_ts, close AS breakout_close
        FROM later JOIN ranges USING (instrument_token, session_date)
        WHERE close > range_high OR close < range_low
        QUALIFY row_number() OVER (PARTITION BY instrument_token, session_date ORDER BY ts) = 1),
    ends AS (SELECT instrument_token, session_date, arg_max(close, ts) AS last_close FROM later GROUP BY ALL)
    SELECT * FROM ranges LEFT JOIN breakouts USING (instrument_token, session_date)
                         LEFT JOIN ends USING (instrument_token, session_date)"""

VWAP = f"""
    SELECT instrument_token, ts,
           CASE WHEN close IS NOT NULL AND volume IS NOT NULL
                THEN sum(close * volume) OVER so_far / nullif(sum(volume) OVER so_far, 0) END AS vwap
    FROM {DISTINCT_BARS} WINDOW so_far AS (PARTITION BY instrument_token, session_date ORDER BY ts)"""

LAST_BARS = f"""
    SELECT instrument_token, (row_number() OVER (PARTITION BY instrument_token ORDER BY ts DESC) - 1)::INT AS bars_back,
           ts, open, high, low, close, volume, lag(close) OVER (PARTITION BY instrument_token ORDER BY ts) AS prev_close
    FROM {DISTINCT_BARS} WHERE {PRICES_NOT_NULL} QUALIFY bars_back < 4"""

CANDLE_INGEST = f"""
    WITH typed AS (
        SELECT exchange, symbol, resolution,
               CASE resolution WHEN 'minute' THEN {parse_strict_timestamp_sql("left(date_time, -2)", "%Y-%m-%d %H:%M:%S")}
                               WHEN 'day' THEN {parse_strict_timestamp_sql("date_time", "%Y-%m-%d")} END AS ts,
               {parse_decimal_sql("trim(open, ' ')")} AS open, {parse_decimal_sql("trim(high, ' ')")} AS high,
               {parse_decimal_sql("trim(low, ' ')")} AS low, {parse_decimal_sql("trim(close, ' ')")} AS close,
               {parse_decimal_sql("trim(volume, ' ')")} AS volume, row_id
        FROM raw_candles WHERE exchange IS NOT NULL AND symbol IS NOT NULL)
    SELECT * FROM typed WHERE ts IS NOT NULL AND {PRICES_NOT_NULL} AND (resolution = 'day' OR {_IN_SESSION})
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, resolution, ts ORDER BY row_id DESC) = 1"""

TRADING_CALENDAR = f"""
    SELECT session_date, (row_number() OVER (ORDER BY session_date))::INT AS session_no
    FROM (SELECT {parse_iso_date_sql("date_time")} AS session_date FROM raw_candles
          WHERE exchange = 'NSE' AND symbol = 'RELIANCE' AND resolution = 'day'
          UNION SELECT {RUN_DATE_LITERAL})
    WHERE session_date <= {RUN_DATE_LITERAL}"""

RESAMPLE_FILL = f"""
    WITH bins AS (
        SELECT exchange, symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bin, arg_min(open, ts) AS open,
               max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, coalesce(sum(volume), 0) AS volume
        FROM ({CANDLE_INGEST}) WHERE resolution = 'minute' GROUP BY ALL),
    slots AS (
        SELECT exchange, symbol, unnest(generate_series(min(bin), max(bin), INTERVAL 5 MINUTE)) AS ts
        FROM bins GROUP BY exchange, symbol),
    gapless AS (
        SELECT s.exchange, s.symbol, ts, open, high, low, close, if(bin = ts, volume, 0) AS volume, bin <> ts AS filled
        FROM slots s ASOF JOIN bins b ON s.exchange = b.exchange AND s.symbol = b.symbol AND ts >= bin)
    SELECT * FROM gapless WHERE {_IN_SESSION} AND ts::DATE IN (SELECT session_date FROM ({TRADING_CALENDAR}))"""

BAR_QUALITY_AUDIT = f"""
    WITH bars AS (SELECT *, ts::DATE AS session_date, count(*) AS copies FROM minute_bars GROUP BY ALL),
    days AS (
        SELECT instrument_token, session_date, count(*) AS n_bars, sum(copies - 1)::BIGINT AS n_repeats,
               count(*) FILTER (NOT ({PRICES_NOT_NULL})) AS n_incomplete,
               count(*) FILTER (ts::TIME < '09:15' OR ts::TIME >= '15:30') AS n_outside
        FROM bars GROUP BY ALL),
    slots AS (
        SELECT *, session_date + TIME '09:15' + to_minutes(n) AS ts
        FROM (SELECT instrument_token, session_date, unnest(range(375)) AS n FROM days)),
    missing AS (
        SELECT *, n - row_number() OVER (PARTITION BY instrument_token, session_date ORDER BY n) AS run
        FROM slots ANTI JOIN (SELECT instrument_token, ts FROM bars WHERE {PRICES_NOT_NULL}) USING (instrument_token, ts)),
    runs AS (SELECT instrument_token, session_date, run, count(*) AS minutes FROM missing GROUP BY ALL)
    SELECT days.*, coalesce(sum(minutes), 0)::BIGINT AS n_missing, coalesce(max(minutes), 0) AS longest_gap
    FROM days LEFT JOIN runs USING (instrument_token, session_date) GROUP BY ALL"""

HISTORY_LIVE_RECONCILIATION = f"""
    WITH pairs AS (
        SELECT instrument_token, ts, h.close AS stored, l.close AS live
        FROM (SELECT * FROM {DISTINCT_BARS} WHERE close IS NOT NULL) h
        FULL JOIN ({TICK_BARS}) l USING (instrument_token, ts)
        QUALIFY ts BETWEEN min(ts) FILTER (live IS NOT NULL) OVER (PARTITION BY instrument_token)
                       AND max(ts) FILTER (stored IS NOT NULL) OVER (PARTITION BY instrument_token))
    SELECT instrument_token, count(stored - live) AS n_both, count(*) FILTER (live IS NULL) AS n_history_only,
           count(*) FILTER (stored IS NULL) AS n_live_only,
           max(abs(stored - live)) AS max_close_gap, avg(abs(stored - live)) AS mean_close_gap
    FROM pairs GROUP BY ALL"""
