"""Forecast the mean width, (high - low) / close, of the next bars, for sizing stops.

Volatility clusters on several time scales, so the model regresses on mean widths and absolute price moves over
short and long lookback windows (a heterogeneous autoregressive, or HAR, model) with a time-of-day term.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)

from tickloom.functions import clock
from tickloom.market import SESSION_CLOSE, SESSION_OPEN
from tickloom.models.registry import save_and_reload
from tickloom.operators.bars import INSTRUMENT, complete
from tickloom.operators.series import Indicator, with_indicators
from tickloom.sources.scratch import checkpoint
from tickloom.sources.store import Store

HORIZON = 15
_LONG_WINDOW = 4 * HORIZON

# Ordinary least squares would be dominated by a few near-worthless options with huge widths. These weights apply one
# iteratively reweighted least squares step, from the recent mean, towards minimal absolute error relative to the baseline width.
_BASELINE_WIDTH = "greatest(long_width, 1e-4)"
_SAMPLE_WEIGHT = f"1 / {_BASELINE_WIDTH} / greatest(abs(actual - recent_width), {_BASELINE_WIDTH} / 10)"

_FEATURES = (
    "width",
    "recent_width",
    "long_width",
    "recent_move",
    "long_width * session_share",
    "long_width * session_share * session_share",
)


def _rolling_features() -> Indicator:
    def compute_moves(window: WindowSpec) -> dict[str, Column]:
        close = col("close")
        prev_close = lag("close").over(window)
        return {
            "move": coalesce(
                F.abs(close - prev_close) / greatest(close, prev_close), lit(0.0)
            )
        }

    def compute_rolling_means(window: WindowSpec) -> dict[str, Column]:
        recent_window = window.rowsBetween(1 - HORIZON, 0)
        return {
            "recent_width": avg("width").over(recent_window),
            "recent_move": avg("move").over(recent_window),
            "long_width": avg("width").over(window.rowsBetween(1 - _LONG_WINDOW, 0)),
        }

    outputs = {name: name for name in ("recent_width", "recent_move", "long_width")}
    return Indicator(
        ("width", "close"),
        outputs,
        (compute_moves, compute_rolling_means),
        lookback=_LONG_WINDOW,
    )


def build_examples(bars: DataFrame, test_from: date) -> DataFrame:
    """Return point-in-time features and the ``actual`` label for each bar with a full horizon left in its day."""
    widths = (
        complete(bars)
        .filter("close > 0")
        .withColumn("width", expr("(high - low) / close"))
    )
    horizon_window = (
        Window.partitionBy(INSTRUMENT, "session_date")
        .orderBy("ts")
        .rowsBetween(1, HORIZON)
    )
    open_seconds = clock.seconds(SESSION_OPEN)
    close_seconds = clock.seconds(SESSION_CLOSE)
    elapsed_fraction = (clock.second_of_day() - open_seconds) / (
        close_seconds - open_seconds
    )
    return (
        with_indicators(widths, _rolling_features(), keep=["width"])
        .withColumn("session_date", clock.date_of())
        .withColumns(
            {
                "actual": when(
                    count("width").over(horizon_window) == HORIZON,
                    avg("width").over(horizon_window),
                ),
                "split": when(col("session_date") < test_from, "train").otherwise(
                    "test"
                ),
                "session_share": least(greatest(elapsed_fraction, lit(0.0)), lit(1.0)),
            }
        )
        .filter("actual IS NOT NULL")
    )


def forecast_ranges(bars: DataFrame, store: Store, test_from: date) -> DataFrame:
    """Fit on the dates before ``test_from`` and forecast for all bars.

    Writes ``range_forecast_errors``, which compares the mean absolute error per split with two naive
    baselines. Falls back to the recent mean width if no training row has a nonzero label.
    """
    features = array_to_vector(array(*map(expr, _FEATURES)))
    examples = checkpoint(build_examples(bars, test_from)).withColumn(
        "features", features
    )
    training = examples.filter("split = 'train'")
    if training.filter("actual != 0").isEmpty():
        scored = examples.withColumn("prediction", col("recent_width"))
    else:
        weighted = training.withColumn("weight", expr(_SAMPLE_WEIGHT))
        regression = LinearRegression(
            labelCol="actual", weightCol="weight", fitIntercept=False, regParam=1e-9
        )
        scored = save_and_reload(
            regression.fit(weighted), store, "range_forecast"
        ).transform(examples)
    scored = scored.withColumn("predicted", expr("greatest(prediction, 0)"))

    forecasts = {
        "model": "predicted",
        "recent_mean": "recent_width",
        "own_width": "width",
    }
    errors = (
        expr(f"avg(abs({forecast} - actual)) AS {name}_error")
        for name, forecast in forecasts.items()
    )
    store.table("range_forecast_errors").replace(
        scored.groupBy("split").agg(expr("count(*) AS n_rows"), *errors)
    )
    return scored.select(INSTRUMENT, "ts", "split", "actual", "predicted")
