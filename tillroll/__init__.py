"""tillroll: batch and streaming analytics for retail order data on Apache Spark.

The package is a set of functions from DataFrames to DataFrames (``operators``,
``functions``), readers and writers (``sources``), report and landing jobs
built from them (``plans``) and Structured Streaming jobs (``streaming``).
Every job runs as a Spark plan; Python only builds the plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
