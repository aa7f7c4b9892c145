"""Models trained on the metric history: forecasting, clustering and recommendations."""
