"""orderlens: order and payment analytics on Spark DataFrames.

The package reads orders (CSV or Parquet) and payment attempts (JSON Lines or
Parquet), and builds reports, data-quality checks, aggregates, incremental and
streaming jobs over them. Every transform takes and returns DataFrames and runs
no action; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
