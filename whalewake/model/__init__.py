"""The wallet anomaly model: robust scaling, an isolation forest, and an alert threshold."""
