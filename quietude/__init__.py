"""quietude: Spark-native analytics for prepaid subscribers who are about to go silent.

The library is a set of lazy DataFrame operators and Spark jobs over Parquet tables:
data-contract checks, point-in-time feature snapshots with an observed-silence label,
exact ranking metrics that never funnel a whole run through one task, campaign
economics, uplift evaluation, drift and backtest monitoring, a model registry kept as
an append-only table, Structured Streaming jobs over the top-up stream, and Spark ML
training and scoring.
"""

__version__ = "0.1.0"
