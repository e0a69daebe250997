"""fleetlens: bus-position feeds on Spark.

Batch and streaming jobs that flatten and validate position reports, attach
the weather in effect, derive each vehicle's speed, flag pings inside the
downtown rectangle, keep a date-partitioned history and an expiring live
view, and answer dashboard and feed-quality queries.

Entry points are the functions in ``fleetlens.plans`` (batch queries and
jobs) and ``fleetlens.streaming.jobs`` (streaming queries).
"""

__version__ = "0.1.0"
