"""DuckDB SQL equivalents of the ``plans.indicators`` queries. Recursive CTEs evaluate recurrences bar by bar."""

from tickloom.plans.bars_sql import DAILY_BARS, RESAMPLE_BARS, VWAP
from tickloom.plans.shared_sql import PRICES_NOT_NULL, DISTINCT_BARS, floor_to_tick_sql

_COMPLETE_BARS = f"(SELECT * FROM {DISTINCT_BARS} WHERE {PRICES_NOT_NULL})"
_SERIES_WINDOW = "PARTITION BY instrument_token ORDER BY ts"
_NEXT_BAR_JOIN = "FROM walk w JOIN bars b ON b.instrument_token = w.instrument_token AND b.n = w.n + 1"


def _numbered_bars_sql(bars: str) -> str:
    """Return SQL that adds the row number ``n``, previous close, directional movement and true range to each bar."""
    return f"""
        SELECT *, row_number() OVER series AS n, lag(close) OVER series AS last_close,
               high - lag(high) OVER series AS rise, lag(low) OVER series - low AS fall,
               greatest(abs(high - low), abs(high - last_close), abs(low - last_close)) AS spread
        FROM {bars} WINDOW series AS ({_SERIES_WINDOW})"""


def _rolling_agg_sql(aggregate: str, value: str, period: int) -> str:
    frame = f"OVER ({_SERIES_WINDOW} ROWS {period - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {period} THEN {aggregate}({value}) {frame} END"


def _wma_sql(value: str, period: int) -> str:
    weighted_values = (
        f"list_transform({_rolling_agg_sql('list', value, period)}, lambda x, i: x * i)"
    )
    return f"list_sum({weighted_values}) / {period * (period + 1) // 2}"


def _ema_step_sql(prev_avg: str, value: str, alpha: str) -> str:
    """Return SQL for one EMA update, where ``w.gap`` is the number of bars since the last non-null value."""
    weight = f"pow(1 - {alpha}, w.gap)"
    return f"coalesce(({weight} * {prev_avg} + {alpha} * {value}) / ({weight} + {alpha}), {prev_avg}, {value})"


def _wilder_step_sql(prev_avg: str, value: str, period: int = 14) -> str:
    return f"coalesce(({prev_avg} * {period - 1} + {value}) / {period}, {value})"


def _ema_rma_sql(bars: str) -> str:
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_numbered_bars_sql(bars)}),
    walk AS (
        SELECT instrument_token, n, ts, close AS ema, close AS rma, 1 AS gap FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, {_ema_step_sql("w.ema", "close", "(2 / 15)")},
               {_ema_step_sql("w.rma", "close", "(1 / 14)")}, if(close IS NULL, w.gap + 1, 1) {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, ema, rma FROM walk"""


def _smma_sql(value: str, period: int) -> str:
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT *, {value} AS x, {_rolling_agg_sql("avg", value, period)} AS seed FROM ({_numbered_bars_sql(_COMPLETE_BARS)})),
    walk AS (
        SELECT instrument_token, n, ts, seed AS smma FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, coalesce((w.smma * {period - 1} + x) / {period}, seed) {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, smma FROM walk"""


def _bollinger_sql(bars: str) -> str:
    return f"""
    SELECT instrument_token, ts, list_avg(closes) + 2 * list_stddev_samp(closes) AS upper_band,
           list_avg(closes) AS mid_band, list_avg(closes) - 2 * list_stddev_samp(closes) AS lower_band
    FROM (SELECT *, {_rolling_agg_sql("list", "close", 20)} AS closes FROM {bars})"""


def _supertrend_sql(bars: str) -> str:
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_numbered_bars_sql(bars)}),
    walk AS (
        SELECT instrument_token, n, ts, close, NULL::DOUBLE AS a, 0::DOUBLE AS u, 0::DOUBLE AS l, 0::DOUBLE AS line
        FROM bars WHERE n = 1
        UNION ALL
        SELECT instrument_token, n, ts, close, next_a, next_u, next_l,
               CASE WHEN was_upper THEN if(close > next_u, next_l, next_u) ELSE if(close < next_l, next_u, next_l) END
        FROM (SELECT b.*, w.line = w.u AS was_upper, {_wilder_step_sql("w.a", "spread")} AS next_a,
                     (high + low) / 2 + 3 * next_a AS above, (high + low) / 2 - 3 * next_a AS below,
                     if(b.n > 14 AND (above < w.u OR last_close > w.u), above, w.u) AS next_u,
                     if(b.n > 14 AND (below > w.l OR last_close < w.l), below, w.l) AS next_l {_NEXT_BAR_JOIN}))
    SELECT instrument_token, ts, line, CASE WHEN line > 0 THEN if(close < line, 'down', 'up') END AS direction
    FROM walk"""


def _stochastic_sql(
    source: str, high: str, low: str, value: str, zero_range_condition: str
) -> str:
    return f"""
    WITH extents AS (SELECT *, {_rolling_agg_sql("max", high, 14)} AS hh, {_rolling_agg_sql("min", low, 14)} AS ll FROM {source}),
    fast AS (SELECT *, CASE WHEN NOT ({zero_range_condition}) THEN 100 * ({value} - ll) / (hh - ll) END AS raw FROM extents),
    slow AS (SELECT instrument_token, ts, {_rolling_agg_sql("avg", "raw", 3)} AS pct_k FROM fast)
    SELECT *, {_rolling_agg_sql("avg", "pct_k", 3)} AS pct_d FROM slow"""


def heikin_ashi_sql(bars: str, key: str) -> str:
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts) AS n,
               {floor_to_tick_sql("(open + high + low + close) / 4")} AS ha_close
        FROM {bars}),
    walk AS (
        SELECT {key}, n, ts, high, low, {floor_to_tick_sql("(open + close) / 2")} AS ha_open, ha_close FROM bars WHERE n = 1
        UNION ALL
        SELECT b.{key}, b.n, b.ts, b.high, b.low, {floor_to_tick_sql("(w.ha_open + w.ha_close) / 2")}, b.ha_close
        FROM walk w JOIN bars b ON b.{key} = w.{key} AND b.n = w.n + 1)
    SELECT {key}, ts, ha_open, greatest(ha_open, ha_close, high) AS ha_high, least(ha_open, ha_close, low) AS ha_low,
           ha_close
    FROM walk"""


def _pivots_sql(pivot: str, levels: str) -> str:
    return f"""
    WITH days AS (
        SELECT instrument_token, session_date, open AS o, lag(high) OVER days AS h, lag(low) OVER days AS l,
               lag(close) OVER days AS c, if(o >= c, c + 2 * h + l, h + 2 * l + c) AS x, {pivot} AS p
        FROM ({DAILY_BARS}) WINDOW days AS (PARTITION BY instrument_token ORDER BY session_date))
    SELECT instrument_token, ts, p AS pivot_point, {levels}
    FROM {DISTINCT_BARS} LEFT JOIN days USING (instrument_token, session_date)"""


SMA = f"SELECT instrument_token, ts, {_rolling_agg_sql('avg', 'close', 14)} AS sma FROM {DISTINCT_BARS}"

EMA_RMA = _ema_rma_sql(DISTINCT_BARS)

WMA_HMA = f"""
    SELECT instrument_token, ts, wma, {_wma_sql("2 * half - wma", 4)} AS hma
    FROM (SELECT *, {_wma_sql("close", 14)} AS wma, {_wma_sql("close", 7)} AS half FROM {DISTINCT_BARS})"""

SMMA = _smma_sql("close", 14)

BOLLINGER = _bollinger_sql(DISTINCT_BARS)

DONCHIAN = f"""
    SELECT instrument_token, ts, upper_band, (upper_band + lower_band) / 2 AS mid_band, lower_band
    FROM (SELECT *, {_rolling_agg_sql("max", "high", 20)} AS upper_band, {_rolling_agg_sql("min", "low", 20)} AS lower_band
          FROM {DISTINCT_BARS})"""

CLOSE_EXTREMES = f"""
    SELECT instrument_token, ts, {_rolling_agg_sql("max", "close", 14)} AS highest_close,
           {_rolling_agg_sql("min", "close", 14)} AS lowest_close, lag(close, 14) OVER ({_SERIES_WINDOW}) AS earlier_close
    FROM {DISTINCT_BARS}"""

ALLIGATOR = f"""
    SELECT instrument_token, ts, lag(slow.smma, 8) OVER series AS jaw, lag(medium.smma, 5) OVER series AS teeth,
           lag(quick.smma, 3) OVER series AS lips
    FROM ({_smma_sql("(high + low) / 2", 13)}) slow
    JOIN ({_smma_sql("(high + low) / 2", 8)}) medium USING (instrument_token, ts)
    JOIN ({_smma_sql("(high + low) / 2", 5)}) quick USING (instrument_token, ts)
    WINDOW series AS ({_SERIES_WINDOW})"""

FRACTAL_BANDS = f"""
    WITH fives AS (
        SELECT instrument_token, ts, {_rolling_agg_sql("list", "high", 5)} AS h, {_rolling_agg_sql("list", "low", 5)} AS l,
               h[3] > greatest(h[1], h[2], h[4], h[5]) AS peak, l[3] < least(l[1], l[2], l[4], l[5]) AS trough
        FROM {_COMPLETE_BARS}),
    lows AS (SELECT instrument_token, ts, sum(l[3]) OVER ({_SERIES_WINDOW} ROWS 4 PRECEDING) AS total
             FROM fives WHERE trough AND NOT peak),
    highs AS (SELECT instrument_token, ts, sum(h[3]) OVER ({_SERIES_WINDOW} ROWS 4 PRECEDING) AS total
              FROM fives WHERE peak AND NOT trough)
    SELECT instrument_token, ts, coalesce(lows.total / 5, 0) AS low_line, coalesce(highs.total / 5, 0) AS high_line
    FROM fives ASOF LEFT JOIN lows USING (instrument_token, ts) ASOF LEFT JOIN highs USING (instrument_token, ts)"""

RSI = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_numbered_bars_sql(_COMPLETE_BARS)}),
    walk AS (
        SELECT instrument_token, n, ts, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, {_wilder_step_sql("w.gain", "greatest(close - last_close, 0)")},
               {_wilder_step_sql("w.loss", "greatest(last_close - close, 0)")} {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, 100 * gain / nullif(gain + loss, 0) AS rsi FROM walk"""

ATR = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_numbered_bars_sql(_COMPLETE_BARS)}),
    walk AS (
        SELECT instrument_token, n, ts, NULL::DOUBLE AS true_range, NULL::DOUBLE AS atr FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, spread, {_wilder_step_sql("w.atr", "spread")} {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, true_range, atr FROM walk"""

SUPERTREND = _supertrend_sql(_COMPLETE_BARS)

MACD = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_numbered_bars_sql(_COMPLETE_BARS)}),
    walk AS (
        SELECT instrument_token, n, ts, close AS fast, close AS slow, 0::DOUBLE AS signal_line FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, fast + (close - fast) * 2 / 13 AS next_fast,
               slow + (close - slow) * 2 / 27 AS next_slow,
               signal_line + (next_fast - next_slow - signal_line) * 2 / 10 {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, fast - slow AS macd, signal_line, macd - signal_line AS histogram FROM walk"""

ADX = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT *, greatest(rise, 0) AS up, greatest(fall, 0) AS down, {_rolling_agg_sql("max", "spread", 14)} > 0 AS active
        FROM ({_numbered_bars_sql(_COMPLETE_BARS)})),
    walk AS (
        SELECT instrument_token, n, ts, NULL::DOUBLE AS p, NULL::DOUBLE AS m, NULL::DOUBLE AS dx,
               NULL::DOUBLE AS adx, 1 AS gap
        FROM bars WHERE n = 1
        UNION ALL
        SELECT b.instrument_token, b.n, b.ts, {_wilder_step_sql("w.p", "if(up < down, 0, up)")} AS next_p,
               {_wilder_step_sql("w.m", "if(down < up, 0, down)")} AS next_m,
               CASE WHEN active THEN 100 * abs(next_p - next_m) / nullif(next_p + next_m, 0) END AS next_dx,
               {_ema_step_sql("w.adx", "next_dx", "(1 / 14)")}, if(next_dx IS NULL, w.gap + 1, 1) {_NEXT_BAR_JOIN})
    SELECT instrument_token, ts, adx FROM walk"""

STOCHASTIC = _stochastic_sql(_COMPLETE_BARS, "high", "low", "close", "hh = ll")

STOCH_RSI = _stochastic_sql(f"({RSI})", "rsi", "rsi", "rsi", "hh - ll < 1e-6")

HEIKIN_ASHI = heikin_ashi_sql(_COMPLETE_BARS, "instrument_token")

PIVOT_STANDARD = _pivots_sql(
    "(h + l + c) / 3",
    """p + abs(p - (h + l) / 2) AS tc, p - abs(p - (h + l) / 2) AS bc, 2 * p - l AS r1, 2 * p - h AS s1,
       p + (h - l) AS r2, p - (h - l) AS s2, h + 2 * (p - l) AS r3, l - 2 * (h - p) AS s3,
       h + 3 * (p - l) AS r4, l - 3 * (h - p) AS s4, h + 4 * (p - l) AS r5, l - 4 * (h - p) AS s5""",
)

PIVOT_CLASSIC = _pivots_sql(
    "(h + l + c) / 3",
    """2 * p - l AS r1, 2 * p - h AS s1, p + (h - l) AS r2, p - (h - l) AS s2,
       p + 2 * (h - l) AS r3, p - 2 * (h - l) AS s3, p + 3 * (h - l) AS r4, p - 3 * (h - l) AS s4""",
)

PIVOT_DEMARK = _pivots_sql("x / 4", "x / 2 - l AS r1, x / 2 - h AS s1")

PIVOT_WOODIE = _pivots_sql(
    "(h + l + 2 * o) / 4",
    """2 * p - l AS r1, 2 * p - h AS s1, p + (h - l) AS r2, p - (h - l) AS s2,
       h + 2 * (p - l) AS r3, l - 2 * (h - p) AS s3, r3 + (h - l) AS r4, s3 + (h - l) AS s4""",
)

PIVOT_FIBONACCI = _pivots_sql(
    "(h + l + c) / 3",
    """p + 0.382 * (h - l) AS r1, p - 0.382 * (h - l) AS s1, p + 0.618 * (h - l) AS r2, p - 0.618 * (h - l) AS s2,
       p + (h - l) AS r3, p - (h - l) AS s3""",
)

PIVOT_CAMARILLA = _pivots_sql(
    "(h + l + c) / 3",
    """c + 1.1 * (h - l) / 12 AS r1, c - 1.1 * (h - l) / 12 AS s1, c + 1.1 * (h - l) / 6 AS r2,
       c - 1.1 * (h - l) / 6 AS s2, c + 1.1 * (h - l) / 4 AS r3, c - 1.1 * (h - l) / 4 AS s3,
       c + 1.1 * (h - l) / 2 AS r4, c - 1.1 * (h - l) / 2 AS s4""",
)

PIVOT_LEVEL_TOUCHES = f"""
    WITH levels AS (
        UNPIVOT (SELECT * FROM ({PIVOT_STANDARD}))
        ON COLUMNS(* EXCLUDE (instrument_token, ts)) INTO NAME level_name VALUE level_price),
    touches AS (
        SELECT *, CASE WHEN low - 1e-6 <= level_price AND level_price <= high + 1e-6 THEN ts END AS touch
        FROM levels JOIN {DISTINCT_BARS} USING (instrument_token, ts))
    SELECT instrument_token, session_date, level_name, level_price, count(touch) AS n_touches,
           min(touch) AS first_touch, max(touch) AS last_touch
    FROM touches GROUP BY ALL"""

INDICATOR_SCREENER = f"""
    WITH day_ends AS (
        SELECT * FROM {_COMPLETE_BARS} QUALIFY ts = max(ts) OVER (PARTITION BY instrument_token, session_date))
    SELECT session_date,
           (row_number() OVER (PARTITION BY session_date ORDER BY round(rsi, 6) DESC, instrument_token))::INT AS place,
           instrument_token, ts, close, rsi, vwap
    FROM day_ends JOIN ({RSI}) USING (instrument_token, ts) JOIN ({VWAP}) USING (instrument_token, ts)
                  JOIN ({SUPERTREND}) USING (instrument_token, ts)
    WHERE direction = 'up' AND rsi IS NOT NULL AND close - vwap > 1e-6
    QUALIFY place <= 10"""


def _closed_bar_supertrend_sql(period: int) -> str:
    return f"""
    SELECT instrument_token, ts + INTERVAL {period} MINUTE AS ts, line AS line_{period}, direction AS direction_{period}
    FROM ({_supertrend_sql(f"(SELECT * FROM ({RESAMPLE_BARS}) WHERE period_minutes = {period})")})"""


MULTI_TIMEFRAME_TREND = f"""
    SELECT instrument_token, ts, line_5, direction_5, line_60, direction_60
    FROM {DISTINCT_BARS} ASOF LEFT JOIN ({_closed_bar_supertrend_sql(5)}) USING (instrument_token, ts)
                         ASOF LEFT JOIN ({_closed_bar_supertrend_sql(60)}) USING (instrument_token, ts)"""

INDICATOR_STORE_REFRESH = f"""
    SELECT instrument_token, ts, ema, upper_band, lower_band, rsi, atr, macd, line, direction, ha_open, ha_close
    FROM ({_ema_rma_sql(_COMPLETE_BARS)}) JOIN ({_bollinger_sql(_COMPLETE_BARS)}) USING (instrument_token, ts)
    JOIN ({RSI}) USING (instrument_token, ts) JOIN ({ATR}) USING (instrument_token, ts)
    JOIN ({MACD}) USING (instrument_token, ts) JOIN ({SUPERTREND}) USING (instrument_token, ts)
    JOIN ({HEIKIN_ASHI}) USING (instrument_token, ts)"""

ARCHIVE_CHART = INDICATOR_STORE_REFRESH

TREND_LEGS = f"""
    WITH chart AS (
        SELECT *, lead(open) OVER ({_SERIES_WINDOW}) AS next_open,
               row_number() OVER ({_SERIES_WINDOW})
               - row_number() OVER (PARTITION BY instrument_token, direction ORDER BY ts) AS run
        FROM ({SUPERTREND}) JOIN {_COMPLETE_BARS} USING (instrument_token, ts)),
    legs AS (
        SELECT instrument_token, min(ts) AS start_ts, max(ts) AS end_ts, direction, count(*) AS n_bars,
               arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
               first(next_open ORDER BY ts) AS entry_price
        FROM chart WHERE direction IS NOT NULL GROUP BY instrument_token, direction, run)
    SELECT *, lead(entry_price) OVER (PARTITION BY instrument_token ORDER BY start_ts) AS exit_price,
           if(direction = 'up', 1, -1) * (exit_price - entry_price) AS points
    FROM legs"""


def _average_rank_sql(value: str) -> str:
    partition_by = "PARTITION BY session_date, indicator, horizon"
    return f"rank() OVER ({partition_by} ORDER BY {value}) + (count(*) OVER ({partition_by}, {value}) - 1) / 2"


INDICATOR_SKILL = f"""
    WITH chart AS MATERIALIZED (
        SELECT session_date, close, [rsi, 100 * histogram / close, 100 * (close - vwap) / close,
                                     100 * (close - sma) / close] AS readings,
               [lead(close, 1) OVER day, lead(close, 5) OVER day, lead(close, 15) OVER day] AS later
        FROM {_COMPLETE_BARS} JOIN ({RSI}) USING (instrument_token, ts) JOIN ({MACD}) USING (instrument_token, ts)
        JOIN ({VWAP}) USING (instrument_token, ts) JOIN ({SMA}) USING (instrument_token, ts)
        WINDOW day AS (PARTITION BY instrument_token, session_date ORDER BY ts)),
    observed AS (
        SELECT *, unnest([1, 5, 15]) AS horizon, unnest(later) / close AS outcome
        FROM (SELECT *, unnest(['rsi', 'macd', 'vwap', 'sma']) AS indicator, round(unnest(readings), 6) AS value
              FROM chart WHERE close > 0))
    SELECT session_date, indicator, horizon, count(*) AS n_bars,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_corr
    FROM (SELECT *, {_average_rank_sql("value")} AS x, {_average_rank_sql("outcome")} AS y
          FROM observed WHERE value IS NOT NULL AND outcome IS NOT NULL)
    GROUP BY ALL"""
