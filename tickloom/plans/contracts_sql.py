"""DuckDB SQL reference implementations of the queries in ``plans.contracts``."""

from tickloom.plans.feed_sql import QUOTES
from tickloom.plans.shared_sql import (
    RUN_DATE_LITERAL,
    parse_iso_date_sql,
    parse_strict_timestamp_sql,
)

_CONTRACTS = "(SELECT DISTINCT * FROM contract_master)"
_NFO_CONTRACTS = f"""(
    SELECT *, {parse_iso_date_sql("expiry_date")} AS expiry FROM {_CONTRACTS}
    WHERE exch = 'NFO' AND symbol IS NOT NULL AND expiry IS NOT NULL)"""
_CONTRACT_COLUMNS = "c.token, symbol, trading_symbol, expiry_date, lot_size"


def _requests_sql(kind: str) -> str:
    return f"(SELECT * FROM lookup_requests WHERE kind = '{kind}')"


def _expiry_rank_sql(key: str) -> str:
    return f"(row_number() OVER (PARTITION BY {key} ORDER BY expiry) - 1)::INT"


def _strike_steps_sql(strikes_query: str, key: str) -> str:
    return f"""
    WITH ladders AS (
        SELECT {key}, count(DISTINCT strike) AS n_strikes, list_sort(list_distinct(list(strike))) AS ladder,
               greatest(0, n_strikes // 2 - 2) + 1 AS lowest,
               greatest(lowest, least(n_strikes - 1, n_strikes // 2 + 2)) AS highest
        FROM ({strikes_query}) GROUP BY {key})
    SELECT {key}, n_strikes,
           CASE WHEN n_strikes > 0 THEN list_reduce(
               [trunc(x * 100)::BIGINT FOR x IN ladder[lowest:highest]], lambda a, b: gcd(a, b)) / 100 END AS step
    FROM ladders"""


def _with_feed_token(options_query: str) -> str:
    return f"""
    SELECT o.*, min(instrument_token) AS instrument_token, arg_min(tradingsymbol, instrument_token) AS tradingsymbol
    FROM ({options_query}) o LEFT JOIN instruments i
      ON i.exchange = 'NFO' AND i.name = o.name AND i.expiry = o.expiry AND i.strike = o.strike
     AND i.instrument_type = o.opt_type
    GROUP BY ALL"""


CONTRACT_MASTER_REFRESH = f"""
    WITH typed AS (
        SELECT nullif(exch, '') AS exch, token, nullif(symbol, '') AS symbol,
               nullif(trading_symbol, '') AS trading_symbol,
               nullif(instrument_type, '') AS instrument_type, nullif(option_type, '') AS option_type, strike_price,
               if(exch = 'CDS', ({parse_strict_timestamp_sql("expiry_date", "%d-%m-%Y")})::DATE, {parse_iso_date_sql("expiry_date")}) AS expiry,
               lot_size
        FROM {_CONTRACTS} WHERE exch <> 'INDICES'
        UNION ALL BY NAME SELECT exch, token, nullif(symbol, '') AS symbol FROM {_CONTRACTS} WHERE exch = 'INDICES')
    SELECT *, CASE WHEN exch IS NULL OR length(exch) <> 3 AND exch <> 'INDICES' THEN 'bad_exchange'
                   WHEN symbol IS NULL THEN 'no_symbol'
                   WHEN exch NOT IN ('NFO', 'CDS', 'MCX', 'BFO', 'BCD') THEN NULL
                   WHEN expiry IS NULL THEN 'bad_expiry'
                   WHEN strike_price IS NULL OR option_type IS NULL THEN 'bad_terms'
                   WHEN coalesce(lot_size, 0) < 1 THEN 'bad_lot' END AS problem
    FROM typed"""

SCRIP_MASTER_LOAD = f"""
    SELECT nullif(trading_symbol, '') AS trading_symbol, nullif(exchange, '') AS exchange,
           nullif(instrument, '') AS instrument, nullif(name, '') AS name,
           {parse_iso_date_sql("expiry_date")} AS expiry, strike_price
    FROM scrip_master
    WHERE coalesce(exchange, '') NOT IN ('CDS', 'BSE') AND (coalesce(expiry_date, '') = '' OR expiry >= {RUN_DATE_LITERAL})"""

_CALLS = f"(SELECT * FROM ({SCRIP_MASTER_LOAD}) WHERE instrument LIKE '%OPT%' AND trading_symbol LIKE '%CE%')"

MASTER_CROSSWALK = f"""
    WITH feed AS (
        SELECT name, expiry, instrument_type AS kind, if(kind = 'FUT', 0, strike) AS strike,
               min(instrument_token) AS instrument_token, count(*) AS n
        FROM instruments WHERE exchange = 'NFO' GROUP BY ALL),
    broker AS (
        SELECT symbol AS name, expiry, if(option_type = 'XX', 'FUT', option_type) AS kind,
               if(kind = 'FUT', 0, strike_price) AS strike, min(token) AS token, count(*) AS n
        FROM {_NFO_CONTRACTS} GROUP BY ALL)
    SELECT name, expiry, kind, strike, instrument_token, token, coalesce(feed.n, 0) AS n_feed,
           coalesce(broker.n, 0) AS n_broker
    FROM feed FULL JOIN broker USING (name, expiry, kind, strike)
    WHERE name IS NOT NULL AND expiry IS NOT NULL AND kind IS NOT NULL AND strike IS NOT NULL"""

LOOKUP_BY_SYMBOL = f"""
    SELECT request_id, c.token IS NOT NULL AS found, {_CONTRACT_COLUMNS}
    FROM {_requests_sql("symbol")} r LEFT JOIN contract_master c ON exch = exchange AND symbol = upper(name)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.token) = 1"""

LOOKUP_BY_TOKEN = f"""
    SELECT request_id, c.token IS NOT NULL AS found, {_CONTRACT_COLUMNS}
    FROM {_requests_sql("token")} r LEFT JOIN {_CONTRACTS} c ON exch = exchange AND c.token = r.token"""

LOOKUP_DERIVATIVE = f"""
    WITH asked AS (
        SELECT *, coalesce(is_fut, true) AS future, coalesce(opt_type, 'PE') AS side,
               CASE WHEN coalesce(exchange, '') NOT IN ('NFO', 'CDS', 'MCX', 'BFO', 'BCD') THEN 'bad_exchange'
                    WHEN coalesce(name, '') = '' THEN 'no_symbol' WHEN expiry IS NULL THEN 'no_expiry'
                    WHEN side NOT IN ('CE', 'PE') THEN 'bad_type'
                    WHEN future AND strike IS NOT NULL THEN 'strike_on_future' END AS fault
        FROM {_requests_sql("derivative")}),
    matches AS (
        SELECT request_id, {_CONTRACT_COLUMNS}
        FROM asked JOIN {_CONTRACTS} c
          ON exch = exchange AND symbol = name
         AND expiry_date = if(exchange = 'CDS', strftime(expiry, '%d-%m-%Y'), strftime(expiry, '%Y-%m-%d'))
        WHERE fault IS NULL AND if(future, strike_price IN (0, -1),
                                   option_type = side AND (coalesce(strike, 0) = 0 OR strike_price = strike)))
    SELECT request_id, {_CONTRACT_COLUMNS}, CASE WHEN c.token IS NULL THEN coalesce(fault, 'no_data') END AS error
    FROM asked LEFT JOIN matches c USING (request_id)"""

SCRIP_LOOKUP = f"""
    WITH asked AS (SELECT * FROM lookup_requests WHERE kind IN ('symbol', 'derivative')),
    matches AS (
        SELECT request_id, trading_symbol FROM asked r JOIN ({SCRIP_MASTER_LOAD}) s USING (name)
        WHERE CASE WHEN kind = 'symbol' THEN s.exchange = 'NSE'
                   WHEN coalesce(is_fut, true) THEN s.expiry = r.expiry AND instrument LIKE '%FUT%'
                   ELSE s.expiry = r.expiry AND instrument LIKE '%OPT%' AND strike_price = strike
                        AND coalesce(opt_type, 'CE') IN ('CE', 'PE')
                        AND contains(trading_symbol, coalesce(opt_type, 'CE')) END)
    SELECT request_id, min(trading_symbol) AS trading_symbol, count(DISTINCT trading_symbol) AS n_matches
    FROM asked LEFT JOIN matches USING (request_id) GROUP BY request_id"""

RESOLVE_REQUESTS = f"""
    WITH asked AS (
        SELECT *, CASE WHEN strike IS NOT NULL THEN 'option' WHEN expiry IS NOT NULL THEN 'future'
                       ELSE 'stock' END AS lookup
        FROM {_requests_sql("resolve")}),
    matches AS (
        SELECT request_id, instrument_token, tradingsymbol FROM asked r JOIN instruments i
          ON tradingsymbol = CASE r.name WHEN 'NIFTY' THEN 'NIFTY 50' WHEN 'BANKNIFTY' THEN 'NIFTY BANK' ELSE r.name END
        WHERE lookup = 'stock' AND i.exchange = 'NSE'
        UNION ALL
        SELECT request_id, instrument_token, tradingsymbol FROM asked r JOIN instruments i USING (name, expiry)
        WHERE i.exchange = 'NFO'
          AND if(lookup = 'future', segment = 'NFO-FUT', i.strike = r.strike AND instrument_type = opt_type))
    SELECT request_id, lookup, instrument_token IS NOT NULL AS found, instrument_token, tradingsymbol
    FROM asked LEFT JOIN matches USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY instrument_token) = 1"""

EXPAND_OPTION_REQUESTS = _with_feed_token(f"""
    SELECT DISTINCT request_id, n.name, e.expiry, s.strike, t.opt_type
    FROM {_requests_sql("combo")} r, unnest(r.combo.names) n(name), unnest(r.combo.expiries) e(expiry),
         unnest(r.combo.strikes) s(strike),
         unnest(if(coalesce(r.opt_type, 'All') = 'All', ['CE', 'PE'], [r.opt_type])) t(opt_type)
    WHERE n.name IS NOT NULL AND e.expiry IS NOT NULL AND s.strike IS NOT NULL""")

STRIKE_STEP_GCD = _strike_steps_sql(
    """SELECT symbol, CASE WHEN strike_price > 0 AND coalesce(option_type, '') <> 'XX' THEN strike_price END AS strike
       FROM contract_master WHERE exch = 'NFO' AND symbol IS NOT NULL""",
    "symbol",
)

STRIKE_STEP_MIN = f"""
    SELECT name, count(*) AS n_strikes, min(gap) AS step
    FROM (SELECT name, strike_price - lag(strike_price) OVER (PARTITION BY name ORDER BY strike_price) AS gap
          FROM (SELECT DISTINCT name, strike_price FROM {_CALLS}
                WHERE exchange = 'NFO' AND name IS NOT NULL AND strike_price IS NOT NULL))
    GROUP BY name"""

STRIKE_LADDERS = f"""
    WITH options AS (SELECT * FROM instruments WHERE segment = 'NFO-OPT' AND name IS NOT NULL)
    SELECT name, expiry, {_expiry_rank_sql("name")} AS nth, list_sort(list_distinct(list(strike))) AS strikes
    FROM options WHERE expiry IS NOT NULL GROUP BY name, expiry
    UNION ALL SELECT name, NULL, NULL, list_sort(list_distinct(list(strike))) FROM options GROUP BY name"""

ATM_STRIKES = f"""
    SELECT request_id, step, round(round_even(price / step, 0) * step, 2) AS atm_strike,
           round((round_even(price / step, 0) + coalesce(deviation, 0)) * step, 2) AS offset_strike
    FROM {_requests_sql("atm")} LEFT JOIN ({STRIKE_STEP_GCD}) ON symbol = name AND step > 0"""

OPTIONS_AROUND_ATM = f"""
    WITH nearest AS (
        SELECT symbol AS name, min(expiry) AS first_expiry FROM {_NFO_CONTRACTS}
        WHERE instrument_type = 'OPTIDX' AND coalesce(option_type, '') <> 'XX' GROUP BY symbol)
    SELECT request_id, c.token, trading_symbol, c.expiry, strike_price, option_type, lot_size
    FROM {_requests_sql("atm")} r JOIN ({ATM_STRIKES}) USING (request_id) LEFT JOIN nearest USING (name)
    JOIN {_NFO_CONTRACTS} c ON symbol = name AND c.expiry = coalesce(r.expiry, first_expiry)
    WHERE deviation >= 1 AND (opt_type IS NULL OR opt_type = option_type)
      AND strike_price BETWEEN round(atm_strike - deviation * step, 2) AND round(atm_strike + deviation * step, 2)"""

_RUNGS = f"""
    SELECT request_id, rung, unnest(['CE', 'PE']) AS opt_type,
           round((round_even(price / step, 0) + rung) * step, 2) AS strike, name, expiry
    FROM (SELECT *, unnest(generate_series(-deviation, deviation))::INT AS rung FROM {_requests_sql("atm")})
    JOIN ({_strike_steps_sql("SELECT name, strike FROM instruments WHERE segment = 'NFO-OPT' AND strike > 0", "name")})
    USING (name)
    WHERE price IS NOT NULL AND expiry IS NOT NULL AND step > 0"""

OPTION_LADDER = f"SELECT * EXCLUDE (name, expiry) FROM ({_with_feed_token(_RUNGS)})"

OPTIONS_IN_BAND = f"""
    SELECT request_id, trading_symbol, s.exchange, instrument, expiry, strike_price
    FROM {_requests_sql("band")} JOIN ({SCRIP_MASTER_LOAD}) s USING (name, expiry)
    WHERE opt_type IN ('CE', 'PE') AND instrument LIKE '%OPT%' AND contains(trading_symbol, opt_type)
      AND strike_price BETWEEN strike_low AND strike_high"""

STRIKES_IN_BAND = f"""
    SELECT request_id, list_sort(list_distinct(list(strike_price))) AS strikes
    FROM {_requests_sql("band")} r LEFT JOIN {_CALLS} s
      ON s.name = r.name AND strike_price BETWEEN strike_low AND strike_high
    GROUP BY request_id"""

OPTION_CHAIN_SNAPSHOT = f"""
    WITH chain AS (
        SELECT symbol, expiry, strike_price AS strike, min(token) FILTER (option_type = 'CE') AS call_token,
               min(token) FILTER (option_type = 'PE') AS put_token
        FROM {_NFO_CONTRACTS} WHERE option_type IN ('CE', 'PE') AND strike_price IS NOT NULL GROUP BY ALL),
    quoted AS (
        SELECT token, arg_max(ltp, msg_seq) AS price, arg_max(oi, msg_seq) AS oi
        FROM {QUOTES} WHERE exchange = 'NFO' GROUP BY token)
    SELECT chain.*, c.price AS call_price, p.price AS put_price, c.oi AS call_oi, p.oi AS put_oi
    FROM chain LEFT JOIN quoted c ON c.token = call_token::VARCHAR LEFT JOIN quoted p ON p.token = put_token::VARCHAR"""

INDEX_EXPIRIES = f"""
    SELECT *, {_expiry_rank_sql("symbol, instrument_type")} AS nth
    FROM (SELECT DISTINCT symbol, instrument_type, expiry FROM {_NFO_CONTRACTS}
          WHERE instrument_type = 'FUTIDX' OR instrument_type = 'OPTIDX' AND coalesce(option_type, '') <> 'XX')"""

MONTH_EXPIRIES = f"""
    WITH weeks AS (
        SELECT *, {_expiry_rank_sql("name")} AS week_nth, lead(expiry) OVER (PARTITION BY name ORDER BY expiry) AS next
        FROM (SELECT DISTINCT name, expiry FROM ({SCRIP_MASTER_LOAD})
              WHERE instrument = 'OPTIDX' AND name IS NOT NULL AND expiry IS NOT NULL)),
    months AS (SELECT name, expiry, {_expiry_rank_sql("name")} AS month_nth FROM weeks WHERE next > last_day(expiry))
    SELECT name, expiry, week_nth, month_nth FROM weeks LEFT JOIN months USING (name, expiry)"""

COMMODITY_EXPIRIES = f"""
    SELECT *, {_expiry_rank_sql("name")} AS nth
    FROM (SELECT DISTINCT name, {parse_iso_date_sql("expiry_date")} AS expiry FROM scrip_master
          WHERE exchange = 'MFO' AND name <> '' AND instrument LIKE '%FUT%' AND expiry >= {RUN_DATE_LITERAL})"""

CURRENT_FUTURES = """
    SELECT instrument_token, tradingsymbol, name, expiry FROM instruments WHERE segment = 'NFO-FUT'
    QUALIFY expiry = min(expiry) FILTER (tradingsymbol LIKE '%RELIANCE%') OVER ()"""

# Covers only the ``implied_volatility`` columns that can be computed without the numerical solver.
VOLATILITY_INPUTS = f"""
    WITH quoted AS (
        SELECT msg_seq, c.token, ltp AS premium, received_at, symbol AS name, {parse_iso_date_sql("expiry_date")} AS expiry
        FROM {QUOTES} q JOIN {_CONTRACTS} c ON q.token = c.token::VARCHAR
        WHERE exchange = 'NFO' AND ltp > 0 AND exch = 'NFO' AND option_type IN ('CE', 'PE') AND strike_price > 0),
    futures AS (
        SELECT name, expiry, min(instrument_token) AS future FROM instruments WHERE segment = 'NFO-FUT' GROUP BY ALL),
    prices AS (
        SELECT instrument_token, received_at AS tick_at, arg_max(last_price, seq) AS price
        FROM ticks WHERE last_price > 0 GROUP BY ALL)
    SELECT msg_seq, token, premium, CASE WHEN tick_at::DATE = received_at::DATE THEN price END AS forward,
           (epoch_us(expiry + TIME '15:30') - epoch_us(received_at)) / (365 * 86400e6) AS years
    FROM quoted LEFT JOIN futures USING (name, expiry)
    ASOF LEFT JOIN prices ON instrument_token = future AND received_at >= tick_at
    WHERE expiry IS NOT NULL"""
