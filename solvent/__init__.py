"""Solvency preparation for non-life insurance and reinsurance portfolios on Spark.

The package turns monthly premium extracts, claims development squares, spot-rate
curves, default curves and treaty positions into the inputs of a solvency capital
calculation: reporting codes, payment patterns, discount factors, counterparty
default adjustments, sliding-scale commissions and retained treaty risk. Every
operator takes and returns Spark DataFrames, so one job covers a whole portfolio,
every closing month and every rate scenario at once.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
