"""Resolve contract lookup requests in bulk using joins.

Each contract list is reduced to its lookup results before it is joined to the requests. When different
request types match on different fields, each contract is exploded into one row per applicable join key,
so that a single equi-join handles all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tickloom.functions.columns import first_matching_label, null_safe_isin, translate
from tickloom.market import DERIVATIVE_EXCHANGES, INDEX_SPOT_SYMBOLS, OPTION_TYPES
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.joins import fan_out, lookup_join
from tickloom.operators.masters import CONTRACT_KEY, OPTION_TERMS, feed_options
from tickloom.operators.skew import first_row_per_key, spread

_CONTRACT_COLUMNS = ("token", "symbol", "trading_symbol", "expiry_date", "lot_size")


def filter_by_kind(requests_df: DataFrame, *kinds: str) -> DataFrame:
    return requests_df.filter(col("kind").isin(*kinds))


def _build_join_key(
    kind: str,
    name: str,
    expiry: str = "NULL",
    strike: str = "NULL",
    opt_type: str = "NULL",
) -> Column:
    """Build a struct join key from SQL expressions. Unused fields are null, and struct comparison treats nulls as equal."""
    return expr(f"""struct('{kind}' AS kind, {name} AS name, string({expiry}) AS expiry,
                   double({strike}) AS strike, string({opt_type}) AS opt_type)""")


def _with_join_keys(
    contracts_df: DataFrame, keys_by_condition: dict[str, Column]
) -> DataFrame:
    """Explode each contract into one row per SQL condition it satisfies, with that condition's join key in ``terms``."""
    candidate_keys = array(
        *(
            when(expr(condition), join_key)
            for condition, join_key in keys_by_condition.items()
        )
    )
    return contracts_df.withColumn("terms", explode(candidate_keys)).filter(
        "terms IS NOT NULL"
    )


def by_symbol(requests_df: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Look up each request's contract by ``exchange`` and upper-cased ``name``, breaking ties by lowest token."""
    join_keys = ["exch", "wanted"]
    keyed_requests_df = requests_df.selectExpr(
        "request_id", "exchange AS exch", "upper(name) AS wanted"
    )
    lookup_df = first_row_per_key(
        contracts_df.selectExpr("exch", "symbol AS wanted", *_CONTRACT_COLUMNS),
        join_keys,
        "token",
    )
    return lookup_join(keyed_requests_df, lookup_df, join_keys).selectExpr(
        "request_id", "token IS NOT NULL AS found", *_CONTRACT_COLUMNS
    )


def by_token(requests_df: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Look up each request's contract by ``exchange`` and ``token``."""
    keyed_requests_df = requests_df.selectExpr(
        "request_id", "exchange AS exch", "token AS wanted"
    )
    lookup_df = (
        contracts_df.select("exch", *_CONTRACT_COLUMNS)
        .distinct()
        .withColumn("wanted", col("token"))
    )
    return lookup_join(keyed_requests_df, lookup_df, ["exch", "wanted"]).selectExpr(
        "request_id", "token IS NOT NULL AS found", *_CONTRACT_COLUMNS
    )


def lookup_derivatives(requests_df: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Return all of the order broker's futures or options that match each request, or one row with its ``error``.

    ``is_fut`` defaults to true and ``opt_type`` defaults to put ('PE').
    An option request with a null or zero strike matches all strikes.
    """
    normalized_df = requests_df.fillna(
        {"is_fut": True, "opt_type": "PE"}
    ).withColumnRenamed("exchange", "exch")
    error_conditions = {
        "bad_exchange": ~null_safe_isin("exch", DERIVATIVE_EXCHANGES),
        "no_symbol": expr("name IS NULL OR name = ''"),
        "no_expiry": isnull("expiry"),
        "bad_type": ~null_safe_isin("opt_type", OPTION_TYPES),
        "strike_on_future": expr("is_fut AND strike IS NOT NULL"),
    }
    expiry_sql = "IF(exch = 'CDS', array_join(reverse(split(string(expiry), '-')), '-'), string(expiry))"
    join_key = (
        when(col("is_fut"), _build_join_key("future", "name", expiry_sql))
        .when(
            col("strike") != 0,
            _build_join_key("option", "name", expiry_sql, "strike", "opt_type"),
        )
        .otherwise(_build_join_key("side", "name", expiry_sql, opt_type="opt_type"))
    )
    keyed_requests_df = normalized_df.withColumn(
        "error", first_matching_label(error_conditions)
    ).select(
        "request_id", "exch", "error", when(isnull("error"), join_key).alias("terms")
    )
    keyed_contracts_df = _with_join_keys(
        contracts_df.filter(col("exch").isin(*DERIVATIVE_EXCHANGES)).dropDuplicates(
            CONTRACT_KEY
        ),
        {
            "strike_price IN (0, -1)": _build_join_key(
                "future", "symbol", "expiry_date"
            ),
            "strike_price != 0": _build_join_key(
                "option", "symbol", "expiry_date", "strike_price", "option_type"
            ),
            f"option_type IN {OPTION_TYPES}": _build_join_key(
                "side", "symbol", "expiry_date", opt_type="option_type"
            ),
        },
    )
    return fan_out(
        keyed_requests_df, keyed_contracts_df, ["exch", "terms"], "left"
    ).selectExpr(
        "request_id",
        *_CONTRACT_COLUMNS,
        "IF(token IS NULL, coalesce(error, 'no_data'), NULL) AS error",
    )


def resolve(requests_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Resolve each request to a feed token: an option if it has a strike, else a future if it has an expiry, else a stock."""
    is_option = isnotnull("strike")
    is_future = isnotnull("expiry")
    keyed_requests_df = requests_df.withColumn(
        "quoted_as", coalesce(translate("name", INDEX_SPOT_SYMBOLS), "name")
    ).select(
        "request_id",
        when(is_option, _build_join_key("option", *OPTION_TERMS))
        .when(is_future, _build_join_key("future", "name", "expiry"))
        .otherwise(_build_join_key("stock", "quoted_as"))
        .alias("terms"),
    )
    is_derivative_sql = "exchange = 'NFO' AND name IS NOT NULL AND expiry IS NOT NULL"
    keyed_instruments_df = _with_join_keys(
        instruments_df,
        {
            "exchange = 'NSE'": _build_join_key("stock", "tradingsymbol"),
            f"{is_derivative_sql} AND segment = 'NFO-FUT'": _build_join_key(
                "future", "name", "expiry"
            ),
            is_derivative_sql: _build_join_key(
                "option", "name", "expiry", "strike", "instrument_type"
            ),
        },
    )
    lookup_df = first_row_per_key(
        keyed_instruments_df.select("terms", INSTRUMENT, "tradingsymbol"),
        "terms",
        INSTRUMENT,
    )
    return lookup_join(keyed_requests_df, lookup_df, "terms").selectExpr(
        "request_id",
        "terms.kind AS lookup",
        f"{INSTRUMENT} IS NOT NULL AS found",
        INSTRUMENT,
        "tradingsymbol",
    )


def lookup_vendor_symbols(requests_df: DataFrame, scrips_df: DataFrame) -> DataFrame:
    """Return the alphabetically first matching trading symbol in ``live_scrips`` for 'symbol' and 'derivative' requests.

    ``n_matches`` above 1 indicates an ambiguous match. ``opt_type`` defaults to call ('CE').
    """
    keyed_requests_df = requests_df.select(
        "request_id",
        when(col("kind") == "symbol", _build_join_key("stock", "name"))
        .when(expr("is_fut IS NOT FALSE"), _build_join_key("future", "name", "expiry"))
        .otherwise(
            _build_join_key(
                "option", "name", "expiry", "strike", "coalesce(opt_type, 'CE')"
            )
        )
        .alias("terms"),
    )
    is_option_sql = "contains(instrument, 'OPT') AND expiry IS NOT NULL AND strike_price IS NOT NULL"
    keyed_scrips_df = _with_join_keys(
        scrips_df.filter("name IS NOT NULL"),
        {
            "exchange = 'NSE'": _build_join_key("stock", "name"),
            "contains(instrument, 'FUT') AND expiry IS NOT NULL": _build_join_key(
                "future", "name", "expiry"
            ),
            f"{is_option_sql} AND contains(trading_symbol, 'CE')": _build_join_key(
                "option", "name", "expiry", "strike_price", "'CE'"
            ),
            f"{is_option_sql} AND contains(trading_symbol, 'PE')": _build_join_key(
                "option", "name", "expiry", "strike_price", "'PE'"
            ),
        },
    )
    lookup_df = keyed_scrips_df.groupBy("terms").agg(
        F.min("trading_symbol").alias("trading_symbol"),
        count_distinct("trading_symbol").alias("n_matches"),
    )
    return (
        lookup_join(keyed_requests_df, lookup_df, "terms")
        .drop("terms")
        .fillna(0, "n_matches")
    )


def expand_combinations(requests_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Expand each request into the Cartesian product of its names, expiries, strikes and types, with feed tokens if listed."""
    option_types = when(col("opt_type") != "All", array("opt_type")).otherwise(
        lit(list(OPTION_TYPES))
    )
    term_arrays = (
        array_distinct(array_compact(f"combo.{field}"))
        for field in ("names", "expiries", "strikes")
    )
    options_df = requests_df.select("request_id", *term_arrays, option_types).toDF(
        "request_id", "name", "expiry", "strike", "opt_type"
    )
    # Repartition after each explode so that even a single request's Cartesian product is built in parallel.
    for col_name in ("name", "expiry"):
        options_df = spread(options_df.withColumn(col_name, explode(col_name)))
    options_df = options_df.withColumn("strike", explode("strike")).withColumn(
        "opt_type", explode("opt_type")
    )
    resolved_df = lookup_join(options_df, feed_options(instruments_df), OPTION_TERMS)
    return resolved_df.select("request_id", *OPTION_TERMS, INSTRUMENT, "tradingsymbol")
