"""Per-series and per-table models: additive trend-seasonality, seasonal ARIMA, forest, network."""
