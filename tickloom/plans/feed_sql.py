"""DuckDB SQL that decodes the market feed, for use in queries that need quotes."""

from tickloom.plans.shared_sql import parse_decimal_sql, parse_json_of_type_sql


def _numeric_fields_sql(**json_keys: str) -> str:
    expressions = {
        column: parse_decimal_sql(f"(body->>'{key}')")
        for column, key in json_keys.items()
    }
    return ", ".join(f"{expr} AS {column}" for column, expr in expressions.items())


QUOTES = rf"""(
    SELECT msg_seq,
           CASE body->>'t' WHEN 'tk' THEN 'market_subscribe' WHEN 'tf' THEN 'market_tick'
                           WHEN 'dk' THEN 'depth_subscribe' WHEN 'df' THEN 'depth_tick' END AS route,
           CASE WHEN regexp_full_match(body->>'ft', '-?\d{{1,11}}')
                THEN make_timestamp(((body->>'ft')::BIGINT + 19800) * 1000000) END AS feed_time,
           body->>'e' AS exchange, body->>'tk' AS token, body->>'ts' AS symbol_name,
           {_numeric_fields_sql(ltp="lp", perc_chg="pc", abs_chg="cv")},
           CASE WHEN regexp_full_match(body->>'v', '-?\d+(\.\d+)?')
                THEN try_cast(split_part(body->>'v', '.', 1) AS BIGINT) END AS volume,
           {_numeric_fields_sql(open="o", high="h", low="l", close="c", avg_price="ap", upper_circuit="uc", lower_circuit="lc")},
           {_numeric_fields_sql(oi="oi", ltq="ltq", tbq="tbq", tsq="tsq")},
           list_sort(list_filter(map_entries(body::MAP(VARCHAR, VARCHAR)), lambda entry: entry.key NOT IN (
               't', 'ft', 'e', 'tk', 'ts', 'lp', 'pc', 'cv', 'v', 'o', 'h', 'l', 'c', 'ap', 'uc', 'lc', 'oi',
               'ltq', 'tbq', 'tsq'))) AS extra,
           received_at
    FROM (SELECT *, {parse_json_of_type_sql("payload", "OBJECT")} AS body FROM feed_messages)
    WHERE route IS NOT NULL)"""
