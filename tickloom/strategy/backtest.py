"""Backtest the strategy on recorded ticks and historical bars."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tickloom.operators.masters import broker_options
from tickloom.operators.strikes import with_trading_step
from tickloom.sources.scratch import checkpoint, materialize_with_stats
from tickloom.sources.tables import Inputs
from tickloom.strategy import positions, signals, universe
from tickloom.strategy.option_orders import build_option_orders
from tickloom.strategy.settings import HISTORY_DAYS, Settings


@dataclass(frozen=True)
class Backtest:
    """Precomputed subscriptions and minute series, reusable across strategy settings."""

    subscriptions: DataFrame
    series: DataFrame

    @classmethod
    def prepare(
        cls, inputs: Inputs, run_date: date, history_days: int = HISTORY_DAYS
    ) -> "Backtest":
        """Scan the ticks once and checkpoint the much smaller minute series to shared storage."""
        validated_watchlist = universe.validate_watchlist(
            inputs["watchlist"], inputs["instruments"]
        )
        subscriptions = materialize_with_stats(
            universe.filter_tradable(validated_watchlist)
        )
        series = universe.minute_series(
            inputs["ticks"],
            inputs["minute_bars"],
            subscriptions,
            run_date,
            history_days,
        )
        return cls(subscriptions, checkpoint(series.drop("source", "volume")))

    def events(self, settings: Settings = Settings()) -> DataFrame:
        return positions.trade_events(
            signals.build_signal_series(self.series, [settings]), self.subscriptions
        )

    def trades(self, settings: Settings = Settings()) -> DataFrame:
        return positions.trades(self.events(settings))

    def orders(
        self, contracts: DataFrame, settings: Settings = Settings()
    ) -> DataFrame:
        subscriptions = with_trading_step(self.subscriptions, contracts)
        return build_option_orders(
            self.events(settings), subscriptions, broker_options(contracts), settings
        )
