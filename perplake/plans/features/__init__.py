"""The feature matrix, its serving copy, and per-candle features at any period."""
