"""The band-reversal option strategy.

Tracks each symbol's current futures contract using Heikin-Ashi candles and Bollinger bands. When a
candle breaches a band and a close shortly afterwards confirms the reversal, the strategy buys a
near-the-money call or put. It exits on a stop loss, on a trailing stop or shortly before market close.
"""
