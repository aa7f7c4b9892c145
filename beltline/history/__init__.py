"""Maintenance of the metric history and the reports derived from it."""
