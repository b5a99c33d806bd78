"""DuckDB SQL fragments shared across queries. Each input table is expected as a view of the same name."""

from tickloom.plans import RUN_DATE

RUN_DATE_LITERAL = f"DATE '{RUN_DATE}'"
PRICES_NOT_NULL = (
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)
DISTINCT_BARS = "(SELECT DISTINCT *, ts::DATE AS session_date FROM minute_bars)"


def floor_to_tick_sql(price: str) -> str:
    return f"floor(round_even(({price}) * 100, 0) / 100 * 100 / 5) * 5 / 100"


def parse_decimal_sql(text: str) -> str:
    is_valid = rf"regexp_full_match({text}, '-?\d+(\.\d+)?') AND isfinite(try_cast({text} AS DOUBLE))"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS DOUBLE) END"


def parse_strict_timestamp_sql(text: str, fmt: str) -> str:
    """Return SQL that parses a timestamp, yielding NULL unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def parse_iso_date_sql(text: str) -> str:
    return f"({parse_strict_timestamp_sql(text, '%Y-%m-%d')})::DATE"


def parse_json_of_type_sql(text: str, expected_type: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{expected_type}' THEN {text}::JSON END END"
