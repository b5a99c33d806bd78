"""DuckDB SQL reference implementations of the queries in ``plans.accounts``."""

from tickloom.plans.feed_sql import QUOTES
from tickloom.plans.shared_sql import (
    parse_decimal_sql,
    parse_json_of_type_sql,
    parse_strict_timestamp_sql,
)

_ORDERS = """(
    SELECT *, min(row_id) OVER (PARTITION BY nstordno) AS first_seen FROM order_book
    QUALIFY row_id = max(row_id) OVER (PARTITION BY nstordno))"""
_ORDER_REQUESTS = (
    "(SELECT request_id, order_no FROM lookup_requests WHERE kind = 'order')"
)


def _list_responses_sql(endpoint: str) -> str:
    return f"""
    SELECT * FROM (SELECT *, json_extract({parse_json_of_type_sql("body", "ARRAY")}, '$[*]') AS items FROM account_responses)
    WHERE endpoint = '{endpoint}' AND len(list_filter(items, lambda x: json_type(x) = 'OBJECT')) = len(items)"""


ORDER_HISTORY_EXPORT = f"""
    SELECT nstordno AS oms_order_id, user_id AS client_id, exchange, trsym AS trading_symbol,
           trantype AS transaction_type, pcode AS product, validity, status AS order_status, qty AS quantity,
           fillshares AS filled_quantity, dscqty AS disclosed_quantity, prc AS price_to_fill, trgprc AS trigger_price,
           avgprc AS average_price, orderentrytime AS exchange_time, exchordid AS exchange_order_id,
           requestid AS nest_request_id, rejreason AS rejection_reason, remarks AS order_tag
    FROM {_ORDERS}"""

ORDER_LOOKUP = f"""
    SELECT request_id, nstordno IS NOT NULL AS found, user_id, sym, trsym, trantype, status, qty, fillshares, avgprc
    FROM {_ORDER_REQUESTS} LEFT JOIN {_ORDERS} ON nstordno = order_no"""

ORDERS_BY_SYMBOL = f"""
    SELECT user_id, sym, list(nstordno ORDER BY first_seen) AS order_numbers, count(*) AS n_orders,
           count(*) FILTER (lower(status) = 'complete') AS n_complete,
           count(*) FILTER (lower(status) = 'rejected') AS n_rejected,
           count(*) FILTER (lower(status) = 'cancelled') AS n_cancelled,
           n_orders - n_complete - n_rejected - n_cancelled AS n_working
    FROM {_ORDERS} WHERE sym IS NOT NULL GROUP BY user_id, sym"""

RELATED_ORDERS = f"""
    SELECT request_id, other.nstordno, sym, other.trsym, other.status, other.nstordno = order_no AS is_requested
    FROM {_ORDER_REQUESTS} JOIN {_ORDERS} own ON own.nstordno = order_no JOIN {_ORDERS} other USING (user_id, sym)"""

ORDER_SLIPPAGE = f"""
    WITH fills AS (
        SELECT *, {parse_strict_timestamp_sql("orderentrytime", "%d/%m/%Y %H:%M:%S")} AS entered_at, {parse_decimal_sql("avgprc")} AS fill_price,
               (SELECT min(token) FROM contract_master WHERE exch = exchange AND trading_symbol = trsym) AS token
        FROM {_ORDERS} WHERE lower(status) = 'complete'),
    prices AS (
        SELECT nstordno, arg_max(ltp, msg_seq) AS market_price
        FROM fills f JOIN {QUOTES} q ON q.exchange = f.exchange AND q.token = f.token::VARCHAR
        WHERE received_at BETWEEN entered_at::DATE AND entered_at GROUP BY nstordno)
    SELECT nstordno, entered_at, token, fill_price, market_price,
           CASE trantype WHEN 'B' THEN fill_price - market_price WHEN 'S' THEN market_price - fill_price END AS slippage
    FROM fills LEFT JOIN prices USING (nstordno)"""

REALISED_PNL = rf"""
    WITH fills AS (
        SELECT nstordno, user_id, exchange, trsym, pcode, trantype, {parse_decimal_sql("avgprc")} AS price,
               CASE WHEN regexp_full_match(fillshares, '\d{{1,9}}') THEN fillshares::BIGINT END AS units,
               {parse_strict_timestamp_sql("orderentrytime", "%d/%m/%Y %H:%M:%S")} AS entered
        FROM {_ORDERS} WHERE units > 0 AND price > 0 AND entered IS NOT NULL AND trantype IN ('B', 'S')
         AND exchange IS NOT NULL AND trsym IS NOT NULL AND pcode IS NOT NULL),
    laid AS (
        SELECT *, sum(units) OVER (
            PARTITION BY user_id, exchange, trsym, pcode, trantype ORDER BY entered, nstordno) AS upto FROM fills),
    matched AS (
        SELECT b.nstordno AS buy_order, s.nstordno AS sell_order, user_id, exchange, trsym, pcode,
               (least(b.upto, s.upto) - greatest(b.upto - b.units, s.upto - s.units))::BIGINT AS qty,
               qty * (s.price - b.price) AS pnl
        FROM laid b JOIN laid s USING (user_id, exchange, trsym, pcode)
        WHERE b.trantype = 'B' AND s.trantype = 'S' AND qty > 0),
    used AS (
        SELECT nstordno, sum(qty) AS gone FROM (SELECT unnest([buy_order, sell_order]) AS nstordno, qty FROM matched)
        GROUP BY nstordno)
    SELECT * FROM matched UNION ALL
    SELECT if(trantype = 'B', nstordno, NULL), if(trantype = 'S', nstordno, NULL), user_id, exchange, trsym, pcode,
           (units - coalesce(gone, 0))::BIGINT AS qty, NULL
    FROM fills LEFT JOIN used USING (nstordno) WHERE qty > 0"""


def _last_book_value_sql(key: str) -> str:
    value_sql = parse_decimal_sql(f"map_from_entries(extra)['{key}']")
    return f"last_value({value_sql} IGNORE NULLS) OVER messages"


def _resting_quantity_sql(side: str) -> str:
    return " + ".join(
        f"coalesce({_last_book_value_sql(f'{side}q{level}')}, 0)"
        for level in range(1, 6)
    )


DEPTH_LIQUIDITY = f"""
    WITH books AS (
        SELECT exchange, token, received_at::DATE AS session_date, {_last_book_value_sql("bp1")} AS bid, {_last_book_value_sql("sp1")} AS ask,
               {_resting_quantity_sql("b")} AS bids, {_resting_quantity_sql("s")} AS asks,
               (epoch_us(lead(received_at) OVER messages) - epoch_us(received_at)) / 1e6 AS lasted
        FROM {QUOTES} WHERE route LIKE 'depth%' AND exchange IS NOT NULL AND token IS NOT NULL
        WINDOW messages AS (PARTITION BY exchange, token, received_at::DATE ORDER BY msg_seq))
    SELECT exchange, token, session_date, count(*) AS n_messages, coalesce(sum(weight), 0) AS quoted_seconds,
           sum(weight * (ask - bid)) / nullif(quoted_seconds, 0) AS avg_spread,
           sum(weight * bids) / nullif(quoted_seconds, 0) AS avg_bid_qty,
           sum(weight * asks) / nullif(quoted_seconds, 0) AS avg_ask_qty
    FROM (SELECT *, if(bid > 0 AND bid <= ask, lasted, NULL) AS weight FROM books)
    GROUP BY exchange, token, session_date"""

NET_POSITIONS = rf"""
    WITH books AS (
        SELECT * FROM ({_list_responses_sql("positions")}) QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id))
    SELECT account_id, position_no, fetched_at, item->>'Exchange' AS exchange, item->>'Token' AS token,
           item->>'Symbol' AS symbol, item->>'Tsym' AS trading_symbol, item->>'Pcode' AS product,
           CASE WHEN regexp_full_match(item->>'Netqty', '-?\d{{1,18}}') THEN (item->>'Netqty')::BIGINT END AS net_qty,
           {parse_decimal_sql("(item->>'Netavgprc')")} AS avg_price, if(net_qty = 0, 'closed', 'open') AS state
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS position_no FROM books)"""

POSITION_VALUATION = f"""
    SELECT account_id, position_no, p.exchange, p.token, net_qty, p.avg_price, ltp AS last_price,
           received_at AS quoted_at, net_qty * (ltp - p.avg_price) AS unrealised
    FROM ({NET_POSITIONS}) p LEFT JOIN {QUOTES} q
      ON q.exchange = p.exchange AND q.token = p.token AND received_at <= fetched_at AND ltp IS NOT NULL
    WHERE state = 'open'
    QUALIFY row_number() OVER (PARTITION BY account_id, position_no ORDER BY msg_seq DESC) = 1"""

FUNDS_REPORT = f"""
    SELECT response_id, item_no, account_id, item->>'segment' AS segment, item->>'category' AS category,
           item->>'net' AS net,
           struct_pack(var_margin := item->>'varmargin', unrealised_m2m := item->>'unrealizedMtomPrsnt',
                       span_margin := item->>'spanmargin', realised_m2m := item->>'realizedMtomPrsnt',
                       premium_present := item->>'premiumPrsnt', pay_out := item->>'payoutamount',
                       multiplier := item->>'multiplier', exposure_margin := item->>'exposuremargin',
                       elm := item->>'elm', debits := item->>'debits') AS utilized,
           struct_pack(pay_in := item->>'rmsPayInAmnt', notional_cash := item->>'notionalCash',
                       direct_collateral_value := item->>'directcollateralvalue', credits := item->>'credits',
                       collateral_value := item->>'collateralvalue',
                       cashmarginavailable := item->>'cashmarginavailable',
                       adhoc_margin := item->>'adhocMargin') AS available
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no FROM ({_list_responses_sql("funds")}))"""

ACCOUNT_PROFILES = f"""
    WITH parsed AS (
        SELECT response_id, {parse_json_of_type_sql("body", "OBJECT")} AS answer,
               CASE WHEN answer IS NULL THEN 'unreadable' WHEN list_contains(json_keys(answer), 'stat') THEN 'error'
                    ELSE 'success' END AS status,
               CASE WHEN status = 'success' THEN answer END AS item, item->>'exchEnabled' AS enabled
        FROM account_responses WHERE endpoint = 'profile')
    SELECT response_id, status, item->>'accountId' AS login_id, item->>'accountName' AS name,
           item->>'cellAddr' AS phone, item->>'emailAddr' AS email_address,
           list_filter([upper(split_part(x, '_', 1)) FOR x IN string_split(enabled, '|')],
                       lambda code: code <> '' OR NOT contains(enabled, '|')) AS exchanges
    FROM parsed"""
