"""Predictive analytics on Spark tables: clean, split, engineer features, fit, tune, stack, score and explain."""

__version__ = "0.1.0"
