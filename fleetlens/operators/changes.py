"""Lasting changes of a route's speed: the cheapest cut of its bucket series into steady stretches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = "route_id string, first long, last long, buckets long, median_speed double"


def _steady_stretches(shortest: int, price: float):
    """The cut of one route's series, as a closure that ships to workers by value.

    A stretch's cost is smallest around its median, which can always be one
    of the series' own values. So the search keeps, for each value, the
    cheapest total whose open stretch lies around it. That is exact, in time
    with the square of the buckets and memory with their number.
    """
    def starts(speeds) -> list[int]:
        import numpy as np
        n, levels = len(speeds), np.unique(speeds)
        total, begun = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        total[0] = 0.0
        cost, start = np.full(len(levels), np.inf), np.zeros(len(levels), dtype=np.int64)
        recent = np.zeros(len(levels))
        for t in range(1, n + 1):
            away = np.abs(levels - speeds[t - 1])
            cost += away
            recent += away
            if t < shortest:
                continue
            fresh = recent + (total[t - shortest] + price)
            better = fresh < cost
            cost[better], start[better] = fresh[better], t - shortest
            best = int(np.argmin(cost))
            total[t], begun[t] = cost[best], start[best]
            recent -= np.abs(levels - speeds[t - shortest])
        found, t = [], n
        while t > 0:
            t = int(begun[t])
            found.append(t)
        return found[::-1]

    def run(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("at")
        at, speeds = pdf["at"].to_numpy(), pdf["avg_speed"].to_numpy()
        cuts = starts(speeds)
        return pd.DataFrame([(pdf["route_id"].iloc[0], at[a], at[b - 1], b - a, float(np.median(speeds[a:b])))
                             for a, b in zip(cuts, cuts[1:] + [len(at)])],
                            columns=["route_id", "first", "last", "buckets", "median_speed"])
    return run


def speed_changes(buckets: DataFrame, shortest: int = 12, price: float = 60.0) -> DataFrame:
    """Stretches of steady speed per route from rows of ``time, route_id, avg_speed``, and the change at each.

    A stretch has at least ``shortest`` buckets (a shorter series is one
    stretch) and costs ``price`` plus its speeds' distances from their
    median; each route's cut has the smallest total. Buckets without a time
    or a finite speed are skipped, and a null route is a route of its own.
    A task holds one route's buckets: some 100,000 a year, however many
    pings are behind them. A year of one route takes about two minutes.
    """
    series = (buckets.where(F.col("time").isNotNull() & (F.abs("avg_speed") < float("inf")))
              .select("route_id", F.unix_micros("time").alias("at"), "avg_speed"))
    stretches = series.groupBy("route_id").applyInPandas(_steady_stretches(shortest, price), STRETCH)
    before = F.lag("median_speed").over(Window.partitionBy("route_id").orderBy("first"))
    return stretches.select("route_id", F.timestamp_micros("first").alias("started_at"),
                            F.timestamp_micros("last").alias("ended_at"), "buckets", "median_speed",
                            (F.col("median_speed") - before).alias("change"))
