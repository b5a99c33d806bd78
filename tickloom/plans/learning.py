"""Queries that fit a model and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import stop_out
from tickloom.models.range_forecast import forecast_ranges
from tickloom.models.regimes import learn_regimes
from tickloom.operators.bars import daily_bars
from tickloom.plans import RUN_DATE
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs, read_table
from tickloom.strategy.backtest import Backtest


def range_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 3, 22)
) -> DataFrame:
    """Return the predicted and actual price range of the next 15 bars."""
    return forecast_ranges(
        read_table(spark, data_dir, "minute_bars"), Store.scratch(spark), test_from
    )


def stop_out_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each trade's probability of hitting its stop loss, training on the trades before the run date."""
    examples = stop_out.build_examples(
        Backtest.prepare(Inputs(spark, data_dir), run_date), test_from=run_date
    )
    return stop_out.estimate_stop_outs(examples, Store.scratch(spark))


def session_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the instruments' daily sessions into four market regimes."""
    return learn_regimes(
        daily_bars(read_table(spark, data_dir, "minute_bars")), Store.scratch(spark)
    )
