"""Visitor propensity analytics on Spark: from nested web sessions to a scored daily audience."""

__version__ = "0.1.0"
