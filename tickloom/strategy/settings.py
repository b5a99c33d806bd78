"""Strategy parameters and constants."""

import csv
from dataclasses import dataclass, fields
from datetime import time
from pathlib import Path

HISTORY_DAYS = 15

# A band break must be confirmed within this many candles.
MAX_CONFIRMATION_BARS = 3

# Open positions are closed at DAY_EXIT_TIME. On expiry day, none are opened at or after EXPIRY_DAY_ENTRY_CUTOFF.
DAY_EXIT_TIME = time(15, 25)
EXPIRY_DAY_ENTRY_CUTOFF = time(14, 0)

DEFAULT_SETTINGS_FILE = Path(__file__).with_name("default_settings.csv")


@dataclass(frozen=True)
class Settings:
    """Bollinger band period (in candles) and width (in standard deviations), and option strike offset (in steps)."""

    band_period: int = 20
    band_multiplier: float = 2
    strike_deviation: int = 1

    def __post_init__(self):
        if self.band_period < 2:
            raise ValueError("band_period must be at least 2")
        if not self.band_multiplier > 0:
            raise ValueError("band_multiplier must be positive")

    @classmethod
    def from_csv(cls, path: str | Path) -> "Settings":
        """Read a local headerless ``name,value`` CSV file. Omitted settings keep their defaults."""
        types = {field.name: field.type for field in fields(cls)}
        with open(path, newline="", encoding="utf-8-sig") as file:
            values = {
                name.strip(): float(value)
                for name, value in filter(None, csv.reader(file))
            }
        if unknown := sorted(values.keys() - types.keys()):
            raise ValueError(
                f"{path}: unknown settings {unknown}; expected {list(types)}"
            )
        return cls(**{name: types[name](value) for name, value in values.items()})
