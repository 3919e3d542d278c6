"""devicelens: Spark-native preparation of device-traffic tables for device classification.

The package turns packet-level capture tables into model-ready datasets: it profiles
and categorises devices, cleans and labels rows, balances and splits them
reproducibly, fits imputers, encoders, scalers and supervised bins, augments rows,
builds nearest-neighbour graphs, and trains, scores and evaluates classifiers.
Every step is a DataFrame transformation so that Spark plans, partitions and
shuffles the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
