"""Estimate, at entry time, the probability that a trade will be stopped out."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, when

from tickloom.functions import clock
from tickloom.models.registry import save_and_reload
from tickloom.operators.indicators import bollinger
from tickloom.sources.scratch import checkpoint
from tickloom.sources.store import Store
from tickloom.strategy import positions, signals
from tickloom.strategy.backtest import Backtest
from tickloom.strategy.settings import DAY_EXIT_TIME, Settings

# Probabilities are clipped to [_EPSILON, 1 - _EPSILON].
_EPSILON = 1e-6
# Strength of the L2 penalty as an equivalent number of trades, so it only matters for small training sets.
_PRIOR_TRADES = 20


def _scaled_distance_sql(distance: str) -> str:
    """Build SQL for a price distance signed by trade direction and scaled to [-1, 1] using the band half-width."""
    return f"coalesce(try_divide(signal.side * ({distance}), abs({distance}) + upper_band - mid_band), 0)"


# All features are known when the entry candle closes, and all are bounded so that outliers cannot dominate.
_FEATURES = (
    _scaled_distance_sql("ha_close - signal.stop"),
    _scaled_distance_sql("close - signal.stop"),
    _scaled_distance_sql("close - mid_band"),
    "double(signal.lookback)",
    "exp(-seconds_left / 900)",
)


def build_examples(
    backtest: Backtest, test_from: date, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per trade with its features (``inputs``), label (``stopped``) and train/test ``split``."""
    bands = bollinger(settings.band_period, settings.band_multiplier, source="ha_close")
    signal_series = signals.build_signal_series(
        backtest.series, [settings], bands
    ).checkpoint()
    entries = (
        signal_series.rows.filter("signal IS NOT NULL")
        .withColumn(
            "seconds_left", clock.seconds(DAY_EXIT_TIME) - clock.second_of_day()
        )
        .selectExpr(
            "symbol", "ts AS entry_ts", f"array({', '.join(_FEATURES)}) AS inputs"
        )
    )
    closed_trades = positions.trades(
        positions.trade_events(signal_series, backtest.subscriptions)
    )
    return closed_trades.join(entries, ["symbol", "entry_ts"]).select(
        "symbol",
        "entry_ts",
        when(clock.date_of("entry_ts") < test_from, "train")
        .otherwise("test")
        .alias("split"),
        (col("reason") == positions.STOP_HIT).alias("stopped"),
        "inputs",
    )


def estimate_stop_outs(examples: DataFrame, store: Store) -> DataFrame:
    """Fit a logistic regression on the training split of ``build_examples`` and add a ``probability`` to every trade.

    Writes ``stop_out_losses``, which compares the log loss per split with a baseline that always predicts the
    training stop-out rate. If the training set does not contain both classes, every probability is 0.5.
    """
    dataset = checkpoint(examples).withColumns(
        {"features": array_to_vector("inputs"), "label": expr("double(stopped)")}
    )
    train_df = dataset.filter("split = 'train'")
    train_count, base_rate = train_df.agg(count("label"), avg("label")).first()
    if base_rate in (None, 0, 1):
        scored, base_rate = dataset.withColumn("probability", lit(0.5)), 0.5
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_TRADES / train_count, tol=1e-4, probabilityCol="chances"
        )
        scored = save_and_reload(estimator.fit(train_df), store, "stop_out").transform(
            dataset
        )
        stop_prob = vector_to_array("chances")[1]
        scored = scored.withColumn(
            "probability", least(greatest(stop_prob, lit(_EPSILON)), lit(1 - _EPSILON))
        )

    loss_exprs = (
        expr(f"-avg(ln(IF(stopped, {prob_sql}, 1 - {prob_sql}))) AS {name}_log_loss")
        for name, prob_sql in {
            "model": "probability",
            "baseline": f"{base_rate}D",
        }.items()
    )
    store.table("stop_out_losses").replace(
        scored.groupBy("split").agg(expr("count(*) AS n_trades"), *loss_exprs)
    )
    return scored.select("symbol", "entry_ts", "split", "stopped", "probability")
