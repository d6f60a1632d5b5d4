"""End-of-day equity and ETF market-data engine on Spark.

Vendor feeds arrive as loosely typed text and JSON. The operators in this package
turn them into typed tables, keep the calendar and instrument reference data,
check daily bars, adjust prices for corporate actions, screen a universe, compute
rolling research features and report which dates are ready for research.

Every operator is a DataFrame-in, DataFrame-out function that handles one date or
years of history in a single Spark plan.
"""

__all__ = ["session"]
