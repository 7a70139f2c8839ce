"""Formbook: race features, fair odds and win-probability models on Spark."""

__version__ = "0.1.0"
