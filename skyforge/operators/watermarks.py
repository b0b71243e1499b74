"""Release watermarks: which edition of each feed was last ingested, and which one comes next.

The control table has one row per feed: ``source_name, version, last_checked_at,
last_ingested_at``. A feed stored twice collapses to its row with the latest ``last_checked_at``.
The manifest lists the available release files: ``source_name, version, path, ...``.

Release rule, from watermark ``vM.m`` (major and minor compared as integers):

1. follow ``vM.(m+1)`` ... ``vM.(m+10)``, stopping at the first missing one; the last found is next;
2. only if step 1 found none, take the lowest existing of ``v(M+1).0`` ... ``v(M+3).0``, then
   follow its ``.1`` ... ``.9`` likewise;
3. otherwise keep the current release.

So the result is not always the newest release: from v4.4 with v4.5 and v5.0 available, reaching
v5.0 takes two runs. A null or malformed watermark keeps its current value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.functions import versions as V
from skyforge.operators.groups import top_per_key

STATE_SCHEMA = "source_name string, version string, last_checked_at timestamp, last_ingested_at timestamp"


def latest_state(state: DataFrame) -> DataFrame:
    """One row per feed (exact name): its row with the latest ``last_checked_at``."""
    return top_per_key(state.select("source_name", "version", "last_checked_at", "last_ingested_at"),
                       "source_name", [("last_checked_at", "desc")])


def seed_watermarks(spark: SparkSession, state: DataFrame | None, seeds: list[tuple[str, str]],
                    now: dt.datetime) -> DataFrame:
    """Add the seed feeds that are absent, at their starting release, checked ``now`` and never
    ingested. Feeds already present keep their state. Seeding again changes nothing."""
    current = latest_state(state) if state is not None else spark.createDataFrame([], STATE_SCHEMA)
    seed_df = spark.createDataFrame([(name, version) for name, version in seeds], "source_name string, version string")
    added = (
        seed_df.dropDuplicates(["source_name"]).join(current.select("source_name"), "source_name", "left_anti")
        .select("source_name", "version", F.lit(now).cast("timestamp").alias("last_checked_at"),
                F.lit(None).cast("timestamp").alias("last_ingested_at"))
    )
    return current.unionByName(added)


def lookup_watermark(state: DataFrame, source_name: str) -> DataFrame:
    """The feed's last ingested release label (no row for an unknown feed)."""
    return latest_state(state).filter(F.col("source_name") == source_name).select(
        "source_name", "version", "last_ingested_at")


def _first_gap(present, start, cap):
    """Number of consecutive steps start, start+1, ... (at most ``cap``) present in the set."""
    steps = F.sequence(F.lit(1), F.lit(cap + 1))
    missing = F.filter(steps, lambda k: ~F.array_contains(present, start + k))
    return F.array_min(missing) - 1


def resolve_release(state: DataFrame, manifest: DataFrame, max_minor_steps: int = 10,
                    max_major_steps: int = 3, max_minor_in_new_major: int = 9) -> DataFrame:
    """Next release per feed of the control table, by the release rule.

    Returns ``source_name, current_version, next_version, to_load, last_ingested_at``;
    ``to_load`` = next is known and (differs from current or the feed was never ingested).
    Only the manifest rows that can be reached are gathered per feed (at most
    ``max_minor_steps`` + ``max_major_steps`` * (``max_minor_in_new_major`` + 1) of them).
    """
    wm = latest_state(state).select(
        "source_name", F.col("version").alias("current_version"), "last_ingested_at",
        V.major("version").alias("wmaj"), V.minor("version").alias("wmin"))
    # A label with leading zeros is no release label: v4.05 is not v4.5.
    exact = V.is_well_formed("version") & (V.label(V.major("version"), V.minor("version")) == F.col("version"))
    avail = manifest.filter(exact).select(
        "source_name", V.major("version").alias("amaj"), V.minor("version").alias("amin")).distinct()
    reach = (
        ((F.col("amaj") == F.col("wmaj")) & (F.col("amin") > F.col("wmin"))
         & (F.col("amin") <= F.col("wmin") + max_minor_steps))
        | ((F.col("amaj") > F.col("wmaj")) & (F.col("amaj") <= F.col("wmaj") + max_major_steps)
           & (F.col("amin") <= max_minor_in_new_major))
    )
    cand = wm.select("source_name", "wmaj", "wmin").join(avail, "source_name").filter(reach)
    same_major = F.col("amaj") == F.col("wmaj")
    sets = cand.groupBy("source_name").agg(
        F.collect_set(F.when(same_major, F.col("amin"))).alias("same"),
        F.collect_set(F.when(~same_major & (F.col("amin") == 0), F.col("amaj"))).alias("majors"),
        F.collect_set(F.when(~same_major, F.struct("amaj", "amin"))).alias("newer"),
    )
    j = wm.join(sets, "source_name", "left")
    same = F.coalesce(F.col("same"), F.array().cast("array<bigint>"))
    run = _first_gap(same, F.col("wmin"), max_minor_steps)
    new_major = F.array_min(F.coalesce(F.col("majors"), F.array().cast("array<bigint>")))
    newer = F.coalesce(F.col("newer"), F.array().cast("array<struct<amaj:bigint,amin:bigint>>"))
    minors_of_new = F.transform(F.filter(newer, lambda s: s["amaj"] == new_major), lambda s: s["amin"])
    new_run = _first_gap(minors_of_new, F.lit(0).cast("bigint"), max_minor_in_new_major)
    nxt = (
        F.when(F.col("wmaj").isNull() | F.col("wmin").isNull(), F.col("current_version"))
        .when(run > 0, V.label(F.col("wmaj"), F.col("wmin") + run))
        .when(new_major.isNotNull(), V.label(new_major, new_run))
        .otherwise(F.col("current_version"))
    )
    out = j.select("source_name", "current_version", nxt.alias("next_version"), "last_ingested_at")
    to_load = F.col("next_version").isNotNull() & (
        (F.col("next_version") != F.coalesce(F.col("current_version"), F.lit(""))) | F.col("last_ingested_at").isNull())
    return out.withColumn("to_load", F.coalesce(to_load, F.lit(False))).select(
        "source_name", "current_version", "next_version", "to_load", "last_ingested_at")


def advance_watermark(state: DataFrame, resolved: DataFrame, loaded: list[str], now: dt.datetime) -> DataFrame:
    """Control table after a check at ``now``: feeds in ``loaded`` (that were due) take their
    next version and both times; every other feed only gets a new check time."""
    cur = latest_state(state)
    r = resolved.select("source_name", "next_version", "to_load")
    j = cur.join(r, "source_name", "left")
    done = F.coalesce(F.col("to_load"), F.lit(False)) & F.col("source_name").isin(list(loaded) or [""])
    ts = F.lit(now).cast("timestamp")
    return j.select(
        "source_name",
        F.when(done, F.col("next_version")).otherwise(F.col("version")).alias("version"),
        ts.alias("last_checked_at"),
        F.when(done, ts).otherwise(F.col("last_ingested_at")).alias("last_ingested_at"),
    )


def feed_lag(state: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed: watermark, newest well-formed release, and how many releases lie above the watermark."""
    wm = latest_state(state).select("source_name", F.col("version").alias("watermark_version"))
    good = manifest.filter(V.is_well_formed("version")).select(
        "source_name", "version", V.major("version").alias("amaj"), V.minor("version").alias("amin")).distinct()
    feeds = manifest.select("source_name").unionByName(state.select("source_name")).distinct()
    newest = good.groupBy("source_name").agg(F.max(F.struct("amaj", "amin", "version")).alias("n"))
    j = feeds.join(wm, "source_name", "left").join(newest, "source_name", "left")
    wmM, wmm = V.major("watermark_version"), V.minor("watermark_version")
    above = good.join(wm, "source_name").filter(
        (F.col("amaj") > V.major("watermark_version"))
        | ((F.col("amaj") == V.major("watermark_version")) & (F.col("amin") > V.minor("watermark_version"))))
    behind = above.groupBy("source_name").agg(F.count_distinct("version").alias("n_behind"))
    j = j.join(behind, "source_name", "left")
    return j.select(
        "source_name", "watermark_version", F.col("n.version").alias("newest_version"),
        F.when(wmM.isNotNull() & wmm.isNotNull(), F.coalesce(F.col("n_behind"), F.lit(0))).cast("bigint")
        .alias("releases_behind"),
    )
