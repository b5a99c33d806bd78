"""Reference data for the Indian exchanges, used by the jobs."""

from datetime import time, timedelta

UTC_OFFSET = timedelta(hours=5, minutes=30)

SESSION_OPEN = time(9, 15)
SESSION_CLOSE = time(15, 30)

# Trading hours by exchange; the closing time is exclusive.
SESSIONS = {
    "NSE": (SESSION_OPEN, SESSION_CLOSE),
    "NFO": (SESSION_OPEN, SESSION_CLOSE),
    "MCX": (time(9, 0), time(23, 30)),
}

# Exchanges that list futures and options.
DERIVATIVE_EXCHANGES = ("NFO", "CDS", "MCX", "BFO", "BCD")

# Call and put.
OPTION_TYPES = ("CE", "PE")

# Spot symbols and strike intervals for the two main indices.
INDEX_SPOT_SYMBOLS = {"NIFTY": "NIFTY 50", "BANKNIFTY": "NIFTY BANK"}
INDEX_STRIKE_STEPS = {"NIFTY": 50.0, "BANKNIFTY": 100.0}

# Reference stock for the trading calendar and expiry dates: it trades every session and always has monthly futures.
EXPIRY_REFERENCE_SYMBOL = "RELIANCE"
