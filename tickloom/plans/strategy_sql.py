"""DuckDB SQL equivalents of the ``plans.strategy`` queries."""

from tickloom.plans.bars_sql import tick_bars_sql
from tickloom.plans.contracts_sql import STRIKE_STEP_GCD
from tickloom.plans.feed_sql import QUOTES
from tickloom.plans.indicators_sql import heikin_ashi_sql
from tickloom.plans.shared_sql import PRICES_NOT_NULL, DISTINCT_BARS, RUN_DATE_LITERAL

SESSION_SETUP = r"""
    WITH symbols AS (
        SELECT symbol,
               CASE WHEN regexp_full_match(lots, '\d{1,9}(\.\d+)?') THEN split_part(lots, '.', 1)::INT END AS lots,
               (SELECT min(expiry) FROM instruments
                WHERE segment = 'NFO-FUT' AND tradingsymbol LIKE '%RELIANCE%') AS expiry
        FROM watchlist WHERE symbol <> '' QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol))
    SELECT symbol, lots, s.expiry, instrument_token, tradingsymbol,
           CASE WHEN instrument_token IS NULL THEN 'no_future' WHEN coalesce(lots, 0) = 0 THEN 'bad_lots'
                ELSE 'ready' END AS status
    FROM symbols s LEFT JOIN instruments i ON segment = 'NFO-FUT' AND name = symbol AND i.expiry = s.expiry
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY instrument_token) = 1"""

_SUBSCRIPTIONS = f"(SELECT symbol, lots, expiry, instrument_token FROM ({SESSION_SETUP}) WHERE status = 'ready')"

SUBSCRIPTIONS_WITH_STRIKE_STEP = f"""(
    SELECT r.*, CASE WHEN symbol = 'NIFTY' THEN 50 WHEN symbol = 'BANKNIFTY' THEN 100
                     WHEN g.step > 0 THEN g.step END AS step
    FROM {_SUBSCRIPTIONS} r LEFT JOIN ({STRIKE_STEP_GCD}) g USING (symbol))"""

HISTORY_LOAD = f"""
    SELECT symbol, ts, session_date, instrument_token, open, high, low, close, volume
    FROM {DISTINCT_BARS} JOIN {_SUBSCRIPTIONS} USING (instrument_token)
    WHERE ts BETWEEN {RUN_DATE_LITERAL} - 15 + TIME '09:15' AND {RUN_DATE_LITERAL} + TIME '15:29'"""


def _merged_bars_sql(ticks: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT symbol, ts,
               CASE WHEN l.ts IS NULL THEN 'history' WHEN h.ts IS NULL THEN 'live' ELSE 'both' END AS source,
               coalesce(h.open, l.open) AS open, greatest(h.high, l.high) AS high, least(h.low, l.low) AS low,
               coalesce(l.close, h.close) AS close, coalesce(h.volume, 0) + coalesce(l.volume, 0) AS volume
        FROM ({HISTORY_LOAD}) h
        FULL JOIN (SELECT * FROM ({tick_bars_sql(ticks)}) JOIN {_SUBSCRIPTIONS} USING (instrument_token)) l USING (symbol, ts))
    WHERE {PRICES_NOT_NULL}"""


def _strategy_ctes(
    ticks: str = "ticks", periods: str = "[20]", multipliers: str = "[2]"
) -> str:
    """Return the CTEs that derive ``signals``, per-bar position state (``walk``) and ``trades`` from merged bars."""
    run_keys = "symbol, band_period, band_multiplier"
    return f"""
    WITH RECURSIVE merged AS MATERIALIZED ({_merged_bars_sql(ticks)}),
    numbered AS MATERIALIZED (
        SELECT symbol, ts, ha_open, ha_high, ha_low, ha_close, close AS price, row_number() OVER series AS n,
               list(ha_close) OVER (PARTITION BY symbol ORDER BY ts ROWS 29 PRECEDING) AS closes
        FROM ({heikin_ashi_sql("merged", "symbol")}) JOIN merged USING (symbol, ts)
        WINDOW series AS (PARTITION BY symbol ORDER BY ts)),
    candles AS MATERIALIZED (
        SELECT * EXCLUDE (closes), list_avg(closes[-band_period:]) AS mean,
               band_multiplier * list_stddev_samp(closes[-band_period:]) AS reach,
               n >= band_period AND ha_low < mean - reach - 1e-6 AS breaks_low,
               n >= band_period AND ha_high > mean + reach + 1e-6 AS breaks_high
        FROM (SELECT *, unnest({multipliers}) AS band_multiplier
              FROM (SELECT *, unnest({periods}) AS band_period FROM numbered))),
    paired AS MATERIALIZED (
        SELECT *, lag({{'high': ha_high, 'low': ha_low, 'close': ha_close, 'above': breaks_high, 'below': breaks_low}})
                  OVER (PARTITION BY {run_keys} ORDER BY ts) AS p
        FROM candles),
    signals AS MATERIALIZED (
        SELECT {run_keys}, t.ts, if(c.ha_open > c.ha_close, 'BUY', 'SELL') AS side, lookback, c.ts AS break_ts,
               if(side = 'BUY', least(c.ha_low, p.low), greatest(c.ha_high, p.high)) AS stop
        FROM (SELECT * REPLACE (n - lookback AS n) FROM (SELECT *, unnest([1, 2, 3]) AS lookback FROM paired)) t
        JOIN candles c USING ({run_keys}, n)
        WHERE c.breaks_low AND c.ha_open > c.ha_close AND t.ha_close > c.ha_high
           OR c.breaks_high AND c.ha_open < c.ha_close AND t.ha_close < c.ha_low
        QUALIFY row_number() OVER (PARTITION BY {run_keys}, t.ts ORDER BY lookback) = 1),
    walked AS MATERIALIZED (
        SELECT {run_keys}, ts, price, ha_close, p, stop AS signal_stop,
               if(ts::DATE = expiry AND ts::TIME >= '14:00', NULL, side) AS signal,
               dense_rank() OVER (ORDER BY {run_keys}, ts::DATE) AS session, row_number() OVER hours AS k,
               lead(ts) OVER hours IS NULL AS is_last
        FROM paired LEFT JOIN signals USING ({run_keys}, ts) JOIN {_SUBSCRIPTIONS} USING (symbol)
        WHERE ts::TIME BETWEEN '09:15' AND '15:24' WINDOW hours AS (PARTITION BY {run_keys}, ts::DATE ORDER BY ts)),
    walk AS (
        SELECT session, 0::BIGINT AS k, NULL::VARCHAR AS left_by,
               NULL::STRUCT(side VARCHAR, entry_ts TIMESTAMP, stop DOUBLE, entry_price DOUBLE) AS held,
               NULL::DOUBLE AS kept_mark, NULL::DOUBLE AS mark
        FROM walked WHERE k = 1
        UNION ALL
        SELECT c.session, c.k,
               CASE held.side
                   WHEN 'BUY' THEN CASE WHEN ha_close < held.stop THEN 'SL HIT' WHEN p.close < mark THEN 'UBB' END
                   WHEN 'SELL' THEN CASE WHEN ha_close > held.stop THEN 'SL HIT' WHEN p.close > mark THEN 'LBB' END
               END AS leaving,
               CASE WHEN held IS NOT NULL AND leaving IS NULL THEN held WHEN signal IS NOT NULL
                    THEN {{'side': signal, 'entry_ts': ts, 'stop': signal_stop, 'entry_price': price}} END AS holding,
               CASE WHEN leaving IS NULL THEN mark END AS kept,
               CASE holding['side']
                   WHEN 'BUY' THEN CASE WHEN kept IS NOT NULL OR p.above THEN greatest(kept, p.low) END
                   WHEN 'SELL' THEN CASE WHEN kept IS NOT NULL OR p.below THEN least(kept, p.high) END
               END
        FROM walk w JOIN walked c ON c.session = w.session AND c.k = w.k + 1),
    holdings AS MATERIALIZED (
        SELECT {run_keys}, held.entry_ts, held.side, held.stop, held.entry_price, ts, mark, kept_mark,
               if(is_last, ts::DATE + TIME '15:25', lead(ts) OVER hours) AS exit_ts,
               if(is_last, price, lead(price) OVER hours) AS exit_price,
               if(is_last, 'Day Exit', lead(left_by) OVER hours) AS reason
        FROM walk JOIN walked USING (session, k)
        WINDOW hours AS (PARTITION BY session ORDER BY k) QUALIFY held IS NOT NULL),
    trades AS (
        SELECT *, round(if(side = 'BUY', exit_price - entry_price, entry_price - exit_price), 2) AS gain
        FROM holdings WHERE reason IS NOT NULL)"""


def open_positions_sql(ticks: str) -> str:
    """Return SQL for the open position after each bar, if any. ``exit_ts`` is when it is next evaluated for exit."""
    return f"{_strategy_ctes(ticks)} SELECT holdings.*, price FROM holdings JOIN walked USING (symbol, ts)"


def option_orders_sql(ticks: str) -> str:
    return f"""{_strategy_ctes(ticks)},
    wanted AS (
        SELECT *, if(side = 'BUY', 'CE', 'PE') AS opt_type,
               round(step * (round_even(entry_price / step, 0) + if(side = 'BUY', 1, -1)), 2) AS strike
        FROM trades JOIN {SUBSCRIPTIONS_WITH_STRIKE_STEP} USING (symbol))
    SELECT w.symbol, entry_ts, unnest(['BUY', 'SELL']) AS action, unnest([entry_ts, exit_ts]) AS ts,
           unnest(['Entry', reason]) AS reason, opt_type, expiry, strike, token, trading_symbol,
           lot_size::BIGINT * lots AS qty
    FROM wanted w LEFT JOIN contract_master c
      ON exch = 'NFO' AND c.symbol = w.symbol AND option_type = opt_type AND strike_price = strike
     AND expiry_date = expiry::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY w.symbol, entry_ts ORDER BY token) = 1"""


MERGE_HISTORY_LIVE = _merged_bars_sql("ticks")

ENTRY_SIGNALS = (
    f"{_strategy_ctes()} SELECT symbol, ts, side, lookback, break_ts, stop FROM signals"
)

TRADE_LIFECYCLE = f"""{_strategy_ctes()}
    SELECT symbol, entry_ts, side, stop, entry_price, exit_ts, exit_price, reason, mark FROM trades"""

TRADE_EVENT_LOG = f"""{_strategy_ctes()}
    SELECT symbol, entry_ts, exit_ts AS ts, 'exit' AS event, side, stop, mark, reason FROM trades
    UNION ALL SELECT symbol, entry_ts, entry_ts, 'entry', side, stop, NULL, NULL FROM trades
    UNION ALL SELECT symbol, entry_ts, ts, 'mark', side, stop, mark, NULL FROM holdings
              WHERE mark IS DISTINCT FROM kept_mark"""

STRATEGY_REPLAY = option_orders_sql("ticks")

STRATEGY_PERFORMANCE = f"""{_strategy_ctes()},
    days AS (
        SELECT symbol, entry_ts::DATE AS session_date, count(*) AS n_trades, count(*) FILTER (gain > 0) AS n_wins,
               count(*) FILTER (reason = 'SL HIT') AS n_stopped, round(sum(gain), 2) AS points
        FROM trades GROUP BY ALL),
    totals AS (
        SELECT *, round(sum(points) OVER (PARTITION BY symbol ORDER BY session_date), 2) AS total_points FROM days)
    SELECT *, round(greatest(max(total_points) OVER (PARTITION BY symbol ORDER BY session_date), 0) - total_points, 2)
              AS drawdown
    FROM totals"""

STRATEGY_PARAMETER_SWEEP = f"""{_strategy_ctes(periods="[10, 20, 30]", multipliers="[1, 2, 3]")},
    results AS (
        SELECT symbol, band_period, band_multiplier, count(gain) AS n_trades, count(*) FILTER (gain > 0) AS n_wins,
               round(coalesce(sum(gain), 0), 2) AS points
        FROM (SELECT DISTINCT symbol, band_period, band_multiplier FROM candles)
        LEFT JOIN trades USING (symbol, band_period, band_multiplier) GROUP BY ALL)
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY points DESC, band_period, band_multiplier))::INT AS place
    FROM results"""

SIGNAL_FORWARD_RETURNS = f"""{_strategy_ctes()},
    futures AS (
        SELECT symbol, ts, close, list(close) OVER ahead AS closes, list(high) OVER ahead AS highs,
               list(low) OVER ahead AS lows
        FROM merged
        WINDOW ahead AS (PARTITION BY symbol, ts::DATE ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)),
    spans AS (
        SELECT *, CASE WHEN len(closes) >= horizon THEN close END AS base, closes[horizon] AS final,
               list_max(highs[:horizon]) AS top, list_min(lows[:horizon]) AS bottom
        FROM (SELECT *, unnest([5, 15, 30]) AS horizon FROM signals) JOIN futures USING (symbol, ts))
    SELECT symbol, ts, horizon, side, if(side = 'BUY', final - base, base - final) AS points,
           if(side = 'BUY', top - base, base - bottom) AS best_points,
           if(side = 'BUY', bottom - base, base - top) AS worst_points
    FROM spans"""

TRADE_EXCURSIONS = f"""{_strategy_ctes()},
    ranges AS (
        SELECT t.symbol, entry_ts, side, entry_price, count(b.ts) AS n_bars, arg_min(open, b.ts) AS open,
               max(high) AS high, min(low) AS low, arg_max(close, b.ts) AS close,
               first(b.ts ORDER BY high DESC, b.ts) AS high_ts, first(b.ts ORDER BY low, b.ts) AS low_ts
        FROM trades t LEFT JOIN merged b
          ON b.symbol = t.symbol AND b.ts > entry_ts AND b.ts <= least(exit_ts, entry_ts::DATE + TIME '15:24')
        GROUP BY ALL)
    SELECT * EXCLUDE (entry_price), if(side = 'BUY', high - entry_price, entry_price - low) AS best_points,
           if(side = 'BUY', low - entry_price, entry_price - high) AS worst_points
    FROM ranges"""

STRATEGY_OPTION_PNL = f"""
    WITH priced AS MATERIALIZED (
        SELECT symbol, entry_ts, action, o.token, qty, ltp, received_at
        FROM ({STRATEGY_REPLAY}) o LEFT JOIN {QUOTES} q
          ON exchange = 'NFO' AND q.token = o.token::VARCHAR AND ltp IS NOT NULL
         AND received_at BETWEEN ts::DATE AND if(reason = 'Day Exit', ts, ts + INTERVAL 1 MINUTE)
        QUALIFY row_number() OVER (PARTITION BY symbol, entry_ts, action ORDER BY msg_seq DESC) = 1)
    SELECT symbol, entry_ts, b.token, b.qty, b.ltp AS buy_premium, b.received_at AS buy_quoted_at,
           s.ltp AS sell_premium, s.received_at AS sell_quoted_at, b.qty * (s.ltp - b.ltp) AS pnl,
           coalesce(sum(pnl) OVER (PARTITION BY symbol ORDER BY entry_ts), 0) AS total_pnl
    FROM priced b JOIN priced s USING (symbol, entry_ts) WHERE b.action = 'BUY' AND s.action = 'SELL'
"""
