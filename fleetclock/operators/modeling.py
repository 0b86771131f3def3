"""Learned views of machine usage: forecasts, anomalies and stop schedules.

All three are fitted with Spark aggregates (regression, percentiles,
sums over candidate windows); each group's model is a handful of numbers,
so nothing but those numbers is ever gathered per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.functions.columns import MACHINE_COLUMNS, machine_key


def _day_index(dt: Column) -> Column:
    return F.datediff(dt, F.lit("1970-01-01").cast("date"))


def forecast_project_hours(project_days: DataFrame, today: Column, horizon_days: int = 28) -> DataFrame:
    """Daily machine-hour forecast per project: linear trend plus a weekday effect.

    ``project_days`` holds (project_id, dt, uptime_hr).  The forecast covers
    the days after ``today``.  The model is fitted on all whole days from each
    project's first to yesterday, those without rows as zero hours; ``lower``/``upper`` are the fit's residual
    spread (one standard deviation), and forecasts are clipped at zero.
    """
    pkey = F.struct("project_id")
    span = project_days.groupBy("project_id").agg(F.min("dt").alias("first_dt"))
    grid = span.select(
        "project_id", F.explode(F.sequence(F.col("first_dt"), F.greatest(F.col("first_dt"), F.date_sub(today, 1)))).alias("dt"))
    hist = (
        grid.withColumn("pkey", pkey)
        .join(project_days.withColumn("pkey", pkey).select("pkey", "dt", "uptime_hr"), ["pkey", "dt"], "left")
        .withColumn("y", F.coalesce("uptime_hr", F.lit(0.0)))
        .withColumn("x", _day_index(F.col("dt")).cast("double"))
        .withColumn("weekday", F.weekday("dt"))
    )
    trend = hist.groupBy("pkey").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"),
    )
    resid = hist.join(trend, "pkey").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
    season = resid.groupBy("pkey", "weekday").agg(F.avg("r").alias("effect"))
    spread = resid.join(season, ["pkey", "weekday"]).groupBy("pkey").agg(
        F.coalesce(F.stddev_pop(F.col("r") - F.col("effect")), F.lit(0.0)).alias("sd"))
    future = trend.select(
        "pkey", "slope", "intercept",
        F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, horizon_days))).alias("dt"),
    ).withColumn("weekday", F.weekday("dt"))
    fc = (future.join(season, ["pkey", "weekday"], "left").join(spread, "pkey")
          .withColumn("mean", F.col("intercept") + F.col("slope") * _day_index(F.col("dt"))
                      + F.coalesce("effect", F.lit(0.0))))
    return fc.select(
        F.col("pkey.project_id").alias("project_id"), "dt",
        F.greatest(F.col("mean"), F.lit(0.0)).alias("forecast_hr"),
        F.greatest(F.col("mean") - F.col("sd"), F.lit(0.0)).alias("lower_hr"),
        F.greatest(F.col("mean") + F.col("sd"), F.lit(0.0)).alias("upper_hr"),
    )


def _median(days: DataFrame, value: str, name: str) -> DataFrame:
    """Per machine, the middle ``value`` of all its days (the lower one of two); a row stands for ``days`` days."""
    counts = days.groupBy("machine", value).agg(F.sum("days").alias("days"))
    machine = Window.partitionBy("machine")
    upto = counts.select("machine", value, F.sum("days").over(machine.orderBy(value)).alias("upto"), F.sum("days").over(machine).alias("all"))
    return upto.where(F.col("upto") * 2 >= F.col("all")).groupBy("machine").agg(F.min(value).alias(name))


def anomalous_days(spans: DataFrame, now: Column, threshold: float = 4.0, floor_hr: float = 1.0) -> DataFrame:
    """Machine-days whose hours stray from the machine's usual day.

    The usual day is the median of the machine's daily hours; the spread is
    the median absolute deviation, scaled to a standard deviation and never
    below ``floor_hr``.  Days more than ``threshold`` spreads away are
    flagged.  The day of ``now`` is unfinished and compared with the same
    part of a usual day.

    ``spans`` comes from ``daily.day_spans``: full days in a row are judged as one row, and only flagged ones are listed.
    """
    passed = F.when(F.col("first_dt") == F.to_date(now), (F.hour(now) + F.minute(now) / 60) / 24).otherwise(1.0)
    days = spans.select(machine_key().alias("machine"), "first_dt", "last_dt", (F.datediff("last_dt", "first_dt") + 1).alias("days"),
                        (F.col("seconds") / F.lit(60) / F.lit(60)).alias("uptime_hr"))
    dev = days.join(_median(days, "uptime_hr", "typical_hr"), "machine").withColumn("typical_hr", F.col("typical_hr") * passed).withColumn(
        "dev", F.abs(F.col("uptime_hr") - F.col("typical_hr")))
    scored = dev.join(_median(dev, "dev", "mad"), "machine").withColumn(
        "spread", F.greatest(F.col("mad") * F.lit(1.4826), F.lit(floor_hr))
    ).withColumn("score", (F.col("uptime_hr") - F.col("typical_hr")) / F.col("spread"))
    return scored.where(F.abs(F.col("score")) > threshold).select(
        *[F.col("machine")[c].alias(c) for c in MACHINE_COLUMNS], F.explode(F.sequence("first_dt", "last_dt")).alias("dt"),
        "uptime_hr", "typical_hr", "score",
        F.when(F.col("score") > 0, F.lit("runaway")).otherwise(F.lit("unusually_short")).alias("kind"),
    )


def idle_stop_schedule(running: DataFrame, idle: DataFrame, sessions: DataFrame, max_window: int = 23, usual: float = 0.9) -> DataFrame:
    """Per machine, the daily stop window that would have saved the most running hours.

    Candidates are windows of 1 to ``max_window`` whole local hours
    (wrapping past midnight) in which nobody ever started the machine, so
    a stop then would not have met a start, and in which it was usually idle: in each hour of
    the day, operators left it alone for the share ``usual`` of its running time.
    ``saved_hr`` is the idle running time in the window over its history.
    ``running`` and ``idle`` come from ``intervals.weekly_hours``.

    Each machine's history is folded into 24 hour-of-day totals by one grouping.  Its
    windows are then scored in that one row, a batch of machines at a time.
    """
    none, h = F.lit(0.0), F.col("h")
    hours = lambda df, ran, idle: df.select(machine_key().alias("machine"), F.col("hour").alias("h"), ran.alias("ran"), idle.alias("idle"), F.lit(0).alias("starts"))
    rows = hours(running, F.col("hours"), none).unionByName(hours(idle, none, F.col("hours"))).unionByName(sessions.select(
        machine_key().alias("machine"), F.hour("start_ts").alias("h"), none.alias("ran"), none.alias("idle"), F.lit(1).alias("starts")))
    by_hour = rows.groupBy("machine", "h").agg(F.sum("ran").alias("ran"), F.sum("idle").alias("idle"), F.sum("starts").alias("starts"))
    free = (F.col("starts") == 0) & (F.col("idle") >= usual * F.col("ran"))
    profile = by_hour.groupBy("machine").agg(
        F.array(*[F.coalesce(F.max(F.when(h == i, F.col("idle"))), none) for i in range(24)]).alias("idle"),
        F.array(*[F.coalesce(F.max(F.when(h == i, free)), F.lit(True)) for i in range(24)]).alias("free"))

    @F.pandas_udf("stop_hour int, window_hours int, saved_hr double")
    def best_window(idle: pd.Series, free: pd.Series) -> pd.DataFrame:
        idle, free = (np.array(column.tolist()).reshape(-1, 24) for column in (idle, free))
        saved, usable, machines = np.zeros(idle.shape), np.ones(free.shape, bool), np.arange(len(idle))
        best, first, length = np.zeros(len(idle)), np.zeros(len(idle), int), np.zeros(len(idle), int)
        for n in range(1, max_window + 1):  # of equal windows, the shortest and then the earliest counts
            saved += np.roll(idle, 1 - n, axis=1)
            usable &= np.roll(free, 1 - n, axis=1)
            score = np.where(usable, saved, 0.0)
            top = score.argmax(axis=1)
            better = score[machines, top] > best
            best[better], first[better], length[better] = score[machines, top][better], top[better], n
        return pd.DataFrame({"stop_hour": first, "window_hours": length, "saved_hr": best})

    return profile.select("machine", best_window("idle", "free").alias("b")).where("b.saved_hr > 0").select(
        *[F.col("machine")[c].alias(c) for c in MACHINE_COLUMNS], "b.stop_hour",
        F.pmod(F.col("b.stop_hour") + F.col("b.window_hours"), F.lit(24)).alias("start_hour"), "b.window_hours", "b.saved_hr")


def unusual_operations(events: DataFrame, prior: float = 10.0, threshold: float = 6.0) -> DataFrame:
    """Operations that depart from what their account usually does.

    An account's habits are the shares of its operations by machine, by verb
    and by hour of day, each mixed with ``prior`` operations of the whole fleet's
    shares.  The score adds up, over the three, the logarithm of how much less usual the
    operation is for this account than for the fleet.  An account with few
    operations has the fleet's habits and so raises no alarm.  Operations of one account, machine,
    verb and hour of day are one row; those scoring over ``threshold`` are returned.
    """
    kinds = ("machine", "verb", "hour")
    acts = events.where(F.col("username").isNotNull()).select(
        F.lower(F.trim("username")).alias("account"), machine_key().alias("machine"),
        F.struct("event").alias("verb"), F.hour("ts").alias("hour"), "ts")
    rows = acts.groupBy("account", *kinds).agg(F.count(F.lit(1)).alias("operations"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    everything = rows.agg(F.sum("operations")).first()[0] or 0
    of_account = rows.groupBy("account").agg(F.sum("operations").alias("n"))
    scored = rows.join(of_account, "account")
    score = F.lit(0.0)
    for kind in kinds:
        own = rows.groupBy("account", kind).agg(F.sum("operations").alias(f"{kind}_own"))
        fleet = own.groupBy(kind).agg((F.sum(f"{kind}_own") / everything).alias(f"{kind}_share"))
        scored = scored.join(own, ["account", kind]).join(fleet, kind)
        expected = prior * F.col(f"{kind}_share")  # the operation itself is no evidence for a habit
        score += F.log((F.col("n") - 1 + prior) * F.col(f"{kind}_share") / (F.col(f"{kind}_own") - 1 + expected))
    return scored.withColumn("score", score).where(F.col("score") > threshold).select(
        "account", *[F.col("machine")[c].alias(c) for c in MACHINE_COLUMNS], F.col("verb.event").alias("event"), "hour",
        "operations", "first_ts", "last_ts", "score")
