"""Typical weekly running patterns, learned from all machines.

A machine is described by 168 numbers: the share of its weeks in which it ran
in each hour of the week.  K-means groups machines with similar weeks; the
number of groups is the one whose groups are best apart (silhouette).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import MACHINE_COLUMNS, machine_key, seconds_between
from fleetclock.operators.intervals import machine_weeks, periods

WEEK_HOURS = 168
PROFILES = ", ".join(f"{c} string" for c in MACHINE_COLUMNS) + (
    ", profile int, pattern string, weekly_hr double, typical_week array<double>")


def weekly_shares(sessions: DataFrame, now: Column) -> DataFrame:
    """Per machine, ``week``: for every hour from Monday 0:00, the share of it that the machine ran.

    Weeks count from the machine's first start to its last stop, at least one.
    """
    life = periods(sessions, now).groupBy(machine_key().alias("machine")).agg(
        F.greatest(F.lit(1.0), seconds_between(F.min("start_ts"), F.max("end_ts")) / (WEEK_HOURS * 3600)).alias("weeks"))
    ran = machine_weeks(sessions, now).groupBy("machine").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.col("us") / (3600 * 1_000_000)))).alias("ran"))  # at most 168 entries
    share = lambda h: F.least(F.lit(1.0), F.coalesce(F.try_element_at("ran", h), F.lit(0.0)) / F.col("weeks"))
    return ran.join(life, "machine").select("machine", F.transform(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)), share).alias("week"))


def pattern_name(week: list[float]) -> str:
    """What a typical week looks like, in two words."""
    def mean(wanted) -> float:
        hours = [share for i, share in enumerate(week) if wanted(i // 24, i % 24)]
        return sum(hours) / len(hours)

    overall = mean(lambda day, hour: True)
    if overall > 0.8:
        return "always on"
    if overall < 0.02:
        return "rarely on"
    parts = {
        "office hours": mean(lambda day, hour: day < 5 and 8 <= hour < 18),
        "evenings": mean(lambda day, hour: day < 5 and 18 <= hour < 22),
        "nights": mean(lambda day, hour: day < 5 and (hour >= 22 or hour < 8)),
        "weekends": mean(lambda day, hour: day >= 5),
    }
    best = max(parts, key=parts.get)
    return best if parts[best] > 1.25 * overall else "any time"


def usage_profiles(sessions: DataFrame, now: Column, fewest: int = 3, most: int = 8, seed: int = 7) -> DataFrame:
    """Each machine with its profile (1 holds most machines), that profile's typical week, and its own hours a week."""
    shares = weekly_shares(sessions, now).withColumn("features", array_to_vector("week")).checkpoint()
    if shares.isEmpty():
        return sessions.sparkSession.createDataFrame([], PROFILES)
    best, best_score = None, float("-inf")
    for k in range(fewest, most + 1):
        model = KMeans(k=k, seed=seed, solver="row").fit(shares)
        apart = sum(size > 0 for size in model.summary.clusterSizes) > 1
        score = ClusteringEvaluator().evaluate(model.transform(shares)) if apart else -1.0
        if score > best_score:
            best, best_score = model, score
    sizes = best.summary.clusterSizes
    ranked = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    centres = [best.clusterCenters()[i].tolist() for i in ranked]
    profiles = sessions.sparkSession.createDataFrame(
        [(i, n, pattern_name(week), week) for n, (i, week) in enumerate(zip(ranked, centres), start=1)],
        "prediction int, profile int, pattern string, typical_week array<double>")
    own = F.aggregate("week", F.lit(0.0), lambda total, share: total + share)
    return best.transform(shares).join(F.broadcast(profiles), "prediction").select(
        *[F.col("machine")[c].alias(c) for c in MACHINE_COLUMNS], "profile", "pattern", own.alias("weekly_hr"), "typical_week")
