"""roadlens: trip telemetry analytics on Spark.

Turns raw per-second phone sensor readings of ride-hailing trips into one row
of behaviour features per trip, resolves the label feed, trains and evaluates a
boosted-tree model that flags dangerous driving, and offers streaming and
incremental forms of the same jobs. Everything is expressed with the Spark
DataFrame API and MLlib so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
