"""Kerbside: operations and profitability analytics for on-demand vehicle fleets, on Spark."""

__version__ = "0.1.0"
