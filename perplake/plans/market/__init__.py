"""Descriptive market analytics over candles, funding, trades and the feature matrix."""
