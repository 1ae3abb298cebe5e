"""Statistical and forecasting models trained on candles and the feature matrix."""
