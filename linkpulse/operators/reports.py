"""Analytic reports over accepted clicks: rankings, time series, shares and roll-ups.

Every report starts from ``accepted_messages`` (decoded, one row per broker
position, only the columns it needs) and is built from grouping, windows and
joins.  Skew rules followed throughout:

* distinct counts and "per X then per Y" figures aggregate in two levels, the
  first keyed by the finer columns, so a hot link or hot address is reduced
  map-side before it reaches a single task;
* top-k per group uses ``row_number() <= k``, which Spark plans with a
  partial per-partition limit before the shuffle;
* global top-k uses ``orderBy().limit()`` (per-partition top-k, then a merge
  of k rows per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.referer import referer_host
from linkpulse.functions.time import MICROS_PER_SECOND, floor_micros, hour_start, utc_day
from linkpulse.operators.messages import POSITION, accepted_messages, accepted_rows, distinct_positions
from linkpulse.operators.windows import window_counts, windowed_clicks


def _ranked(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None) -> DataFrame:
    """Keep ranks 1..k by ``order`` (within ``partition`` when given) with an INT ``rank``."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- rankings

def top_links_by_clicks(messages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` links with most accepted clicks; ties to the smaller short_id."""
    counts = accepted_messages(messages, ["short_id"]).groupBy("short_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    ranked = _ranked(counts, [F.desc("clicks"), F.asc("short_id")], k)
    return ranked.select(F.col("rank").cast("int"), "short_id", "clicks")


def top_referers_per_link(messages: DataFrame, k: int = 5) -> DataFrame:
    """Each link's ``k`` most frequent exact non-null referers."""
    counts = (accepted_messages(messages, ["short_id", "referer"])
              .where(F.col("referer").isNotNull())
              .groupBy("short_id", "referer").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = _ranked(counts, [F.desc("clicks"), F.asc("referer")], k, ["short_id"])
    return ranked.select("short_id", F.col("rank").cast("int"), "referer", "clicks")


def creator_top_links(messages: DataFrame, k: int = 3) -> DataFrame:
    """For each creator, the ``k`` of their links with most clicks."""
    counts = (accepted_messages(messages, ["short_id", "short_created_by"])
              .where(F.col("short_created_by").isNotNull())
              .groupBy("short_created_by", "short_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = _ranked(counts, [F.desc("clicks"), F.asc("short_id")], k, ["short_created_by"])
    return ranked.select("short_created_by", F.col("rank").cast("int"), "short_id", "clicks")


def top_links_per_hour(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked links in every UTC hour."""
    counts = (accepted_messages(messages, ["short_id", "event_ts"])
              .groupBy(hour_start(F.col("event_ts")).alias("hour_start"), "short_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    ranked = _ranked(counts, [F.desc("clicks"), F.asc("short_id")], k, ["hour_start"])
    return ranked.select("hour_start", F.col("rank").cast("int"), "short_id", "clicks")


def user_agent_top(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null user-agent strings."""
    counts = (accepted_messages(messages, ["user_agent"])
              .where(F.col("user_agent").isNotNull())
              .groupBy("user_agent").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = _ranked(counts, [F.desc("clicks"), F.asc("user_agent")], k)
    return ranked.select(F.col("rank").cast("int"), "user_agent", "clicks")


def heavy_ip_report(messages: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` client addresses with most clicks, with the links they clicked."""
    per_pair = (accepted_messages(messages, ["ip_address", "short_id"])
                .where(F.col("ip_address").isNotNull())
                .groupBy("ip_address", "short_id").agg(F.count(F.lit(1)).alias("clicks")))
    per_ip = per_pair.groupBy("ip_address").agg(F.sum("clicks").alias("clicks"),
                                                 F.count(F.lit(1)).alias("links"))
    ranked = _ranked(per_ip, [F.desc("clicks"), F.asc("ip_address")], k)
    return ranked.select(F.col("rank").cast("int"), "ip_address", "clicks", "links")


# ------------------------------------------------------------ group counts

def _clicks_and_links(clicks: DataFrame, key: Column, name: str) -> DataFrame:
    """Clicks and distinct links per ``key``; null keys form one group."""
    per_pair = (clicks.select(key.alias(name), "short_id")
                .groupBy(name, "short_id").agg(F.count(F.lit(1)).alias("clicks")))
    return per_pair.groupBy(name).agg(F.sum("clicks").alias("clicks"),
                                      F.count(F.lit(1)).alias("links"))


def clicks_per_creator(messages: DataFrame) -> DataFrame:
    """Clicks and clicked links per creator; clicks without a creator form one group."""
    clicks = accepted_messages(messages, ["short_id", "short_created_by"])
    return _clicks_and_links(clicks, F.col("short_created_by"), "short_created_by")


def request_host_breakdown(messages: DataFrame) -> DataFrame:
    """Clicks and links per exact request host (null is one group)."""
    clicks = accepted_messages(messages, ["short_id", "request_host"])
    return _clicks_and_links(clicks, F.col("request_host"), "request_host")


def referer_host_rollup(messages: DataFrame) -> DataFrame:
    """Clicks and links per referring host, case and paths folded together."""
    clicks = accepted_messages(messages, ["short_id", "referer"])
    return _clicks_and_links(clicks, referer_host(F.col("referer")), "host")


def edited_link_report(messages: DataFrame) -> DataFrame:
    """Links whose clicks carry two or more target URLs or creators."""
    clicks = accepted_messages(messages, ["short_id", "long_url", "short_created_by"])
    per_link = clicks.groupBy("short_id").agg(
        F.countDistinct("long_url").alias("urls"),
        F.countDistinct("short_created_by").alias("creators"),
        F.count(F.lit(1)).alias("clicks"))
    return (per_link.where((F.col("urls") >= 2) | (F.col("creators") >= 2))
            .select("short_id", "urls", "creators", "clicks"))


def referer_null_share(messages: DataFrame) -> DataFrame:
    """Per link: clicks with a null referer and with an empty one, and the null share."""
    clicks = accepted_messages(messages, ["short_id", "referer"])
    per_link = clicks.groupBy("short_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("referer").isNull(), 1)).alias("null_referers"),
        F.count(F.when(F.col("referer") == "", 1)).alias("empty_referers"))
    return per_link.withColumn("null_share", F.col("null_referers") / F.col("clicks"))


def repeat_clicker_share(messages: DataFrame) -> DataFrame:
    """Per link: clicks from addresses that clicked that link at least twice."""
    per_pair = (accepted_messages(messages, ["short_id", "ip_address"])
                .groupBy("short_id", "ip_address").agg(F.count(F.lit(1)).alias("n")))
    repeat = F.when(F.col("ip_address").isNotNull() & (F.col("n") >= 2), F.col("n")).otherwise(0)
    per_link = per_pair.groupBy("short_id").agg(F.sum("n").alias("clicks"),
                                                 F.sum(repeat).alias("repeat_clicks"))
    return per_link.withColumn("repeat_share", F.col("repeat_clicks") / F.col("clicks"))


# ------------------------------------------------------------- time series

def hourly_link_series(messages: DataFrame) -> DataFrame:
    """Clicks per link and UTC hour; hours without clicks have no row."""
    return (accepted_messages(messages, ["short_id", "event_ts"])
            .groupBy("short_id", hour_start(F.col("event_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def click_spikes(messages: DataFrame, min_clicks: int = 10, times_usual: float = 5, past_hours: int = 24) -> DataFrame:
    """Hours in which a link got ``times_usual`` the clicks of its mean hour in the ``past_hours`` before, and ``min_clicks`` at least.

    Hours without clicks count as 0.  The first ``past_hours`` on record are not judged, since their past is incomplete.
    """
    hours = hourly_link_series(messages)
    first = hours.select(F.min("hour_start")).scalar()
    past = Window.partitionBy("short_id").orderBy(F.unix_seconds("hour_start")).rangeBetween(-3600 * past_hours, -3600)
    usual = F.coalesce(F.sum("clicks").over(past), F.lit(0)) / past_hours
    return (hours.withColumn("usual_clicks", usual)
            .where((F.col("clicks") >= min_clicks) & (F.col("clicks") >= times_usual * F.col("usual_clicks")))
            .where(F.unix_seconds("hour_start") >= F.unix_seconds(first) + 3600 * past_hours))


def daily_link_clicks(messages: DataFrame) -> DataFrame:
    """Clicks per link and UTC day."""
    return (accepted_messages(messages, ["short_id", "event_ts"])
            .groupBy("short_id", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def cumulative_daily_clicks(messages: DataFrame) -> DataFrame:
    """Clicks per link and day with the link's running total up to that day."""
    daily = daily_link_clicks(messages)
    running = Window.partitionBy("short_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_clicks", F.sum("clicks").over(running))


def day_over_day_change(messages: DataFrame) -> DataFrame:
    """Per link and day of the global day range: clicks, the day before, and the change.

    Every link gets every day between the first and last day of any click
    (zero days included); the range bounds are two scalar subqueries.
    """
    daily = daily_link_clicks(messages)
    first_day = daily.select(F.min("day")).scalar()
    last_day = daily.select(F.max("day")).scalar()
    grid = (daily.select("short_id").distinct()
            .select("short_id", F.explode(F.sequence(first_day, last_day)).alias("day")))
    filled = (grid.join(daily, ["short_id", "day"], "left")
              .withColumn("clicks", F.coalesce(F.col("clicks"), F.lit(0).cast("long"))))
    by_day = Window.partitionBy("short_id").orderBy("day")
    prev = F.lag("clicks").over(by_day)
    return (filled.withColumn("prev_clicks", prev)
            .withColumn("change", F.col("clicks") - F.col("prev_clicks"))
            .select("short_id", "day", "clicks", "prev_clicks", "change"))


def daily_clicks_rollup(messages: DataFrame) -> DataFrame:
    """Daily clicks at four levels: link, creator, day and grand total, in one result.

    ``level`` is 0 for (creator, link, day), 1 for (creator, day), 2 for day
    and 3 for the grand total.  A null creator at levels 0 and 1 is the group
    of clicks without a creator.
    """
    clicks = accepted_messages(messages, ["short_id", "short_created_by", "event_ts"]).select(
        utc_day(F.col("event_ts")).alias("day"), "short_created_by", "short_id")
    rolled = clicks.rollup("day", "short_created_by", "short_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.grouping_id().alias("gid"))
    return rolled.select(F.bit_count("gid").cast("int").alias("level"),
                         "short_created_by", "short_id", "day", "clicks")


def link_activity_span(messages: DataFrame) -> DataFrame:
    """Per link: first and last click, active days and clicks."""
    clicks = accepted_messages(messages, ["short_id", "event_ts"])
    per_day = clicks.groupBy("short_id", utc_day(F.col("event_ts")).alias("day")).agg(
        F.min("event_ts").alias("first_click"), F.max("event_ts").alias("last_click"),
        F.count(F.lit(1)).alias("clicks"))
    return per_day.groupBy("short_id").agg(
        F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"),
        F.count(F.lit(1)).alias("active_days"), F.sum("clicks").alias("clicks"))


def unique_visitors_per_link(messages: DataFrame) -> DataFrame:
    """Per link and day: clicks and exact distinct non-null client addresses."""
    clicks = accepted_messages(messages, ["short_id", "event_ts", "ip_address"])
    per_ip = clicks.groupBy("short_id", utc_day(F.col("event_ts")).alias("day"), "ip_address").agg(
        F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("short_id", "day").agg(F.sum("n").alias("clicks"),
                                                 F.count("ip_address").alias("visitors"))


def inter_click_gap_stats(messages: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per link with two or more clicks: smallest, largest and mean gap in milliseconds.

    Gaps between consecutive clicks are found in two levels so that a popular
    link is never sorted in one task: first inside each (link, minute)
    bucket, then between the last click of a bucket and the first click of
    the next non-empty bucket (one row per bucket at the second level).
    """
    clicks = accepted_rows(messages, ["short_id", "event_ts"]).select(
        *POSITION, "short_id", "event_ts",
        floor_micros(F.col("event_ts"), bucket_seconds * MICROS_PER_SECOND).alias("bucket"))
    clicks = distinct_positions(clicks, ["short_id", "bucket"])
    ms = F.unix_millis(F.col("event_ts"))
    in_bucket = Window.partitionBy("short_id", "bucket").orderBy("event_ts")
    gaps = clicks.withColumn("gap", ms - F.lag(ms).over(in_bucket))
    buckets = gaps.groupBy("short_id", "bucket").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"), F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))
    across = Window.partitionBy("short_id").orderBy("bucket")
    buckets = buckets.withColumn(
        "edge_gap", F.unix_millis(F.col("first")) - F.unix_millis(F.lag("last").over(across)))
    per_link = buckets.groupBy("short_id").agg(
        F.sum("clicks").alias("clicks"),
        F.least(F.min("min_gap"), F.min("edge_gap")).alias("min_gap_ms"),
        F.greatest(F.max("max_gap"), F.max("edge_gap")).alias("max_gap_ms"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return (per_link.where(F.col("clicks") >= 2)
            .select("short_id", "clicks", "min_gap_ms", "max_gap_ms",
                    ((F.unix_millis(F.col("last")) - F.unix_millis(F.col("first")))
                     / (F.col("clicks") - 1)).alias("mean_gap_ms")))


# ------------------------------------------------------------- window shape

def busiest_window_per_link(messages: DataFrame) -> DataFrame:
    """Each link's peak 10 s window (earliest on ties), its count, and its window count."""
    counts = window_counts(messages)
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("window_start").alias("ws")))
    per_link = counts.groupBy("short_id").agg(best.alias("best"), F.count(F.lit(1)).alias("windows"))
    return per_link.select("short_id", F.col("best.ws").alias("window_start"),
                           (-F.col("best.neg")).alias("peak_count"), "windows")


def window_count_distribution(messages: DataFrame) -> DataFrame:
    """How many link windows hold each click count."""
    counts = window_counts(messages)
    return (counts.groupBy("count").agg(F.count(F.lit(1)).alias("windows"))
            .withColumn("clicks", F.col("count") * F.col("windows")))


def blanked_window_report(messages: DataFrame) -> DataFrame:
    """Per link: windows, windows blanked by a null referer, and referer clicks lost to it."""
    per_window = windowed_clicks(messages).groupBy("short_id", "window_start").agg(
        F.max(F.col("referer").isNull()).alias("blanked"),
        F.count("referer").alias("with_referer"))
    return per_window.groupBy("short_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("blanked"), 1)).alias("blanked_windows"),
        F.coalesce(F.sum(F.when(F.col("blanked"), F.col("with_referer"))), F.lit(0))
        .cast("long").alias("lost_referer_clicks"))


# ------------------------------------------------------- links vs. stores

def link_clicks(messages: DataFrame) -> DataFrame:
    """Accepted clicks and first click time per link."""
    return accepted_messages(messages, ["short_id", "event_ts"]).groupBy("short_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("event_ts").alias("first_click"))


def new_links_report(messages: DataFrame, totals_text: DataFrame) -> DataFrame:
    """Links with clicks in the messages but no row in the existing totals table."""
    return link_clicks(messages).join(totals_text.select("short_id"), "short_id", "left_anti")


def dormant_links(messages: DataFrame, totals_text: DataFrame) -> DataFrame:
    """Rows of the existing totals table whose link got no accepted click."""
    clicked = accepted_rows(messages, ["short_id"]).select("short_id").distinct()
    return totals_text.select("short_id", "count").join(clicked, "short_id", "left_anti")


def history_link_clicks(history: DataFrame) -> DataFrame:
    """Distinct click ids per link in the stored click log (repeated rows count once)."""
    per_id = history.select("short_id", "id").distinct()
    return per_id.groupBy("short_id").agg(F.count(F.lit(1)).alias("history_clicks"))


def history_vs_stream_growth(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Per link: clicks in the stored click log against accepted clicks in the messages."""
    week = accepted_messages(messages, ["short_id"]).groupBy("short_id").agg(
        F.count(F.lit(1)).alias("week_clicks"))
    joined = history_link_clicks(history).join(week, "short_id", "full_outer")
    return joined.select("short_id",
                         F.coalesce("history_clicks", F.lit(0).cast("long")).alias("history_clicks"),
                         F.coalesce("week_clicks", F.lit(0).cast("long")).alias("week_clicks"))


def snapshot_reconciliation(totals_text: DataFrame, history: DataFrame) -> DataFrame:
    """Stored per-link counts against the distinct clicks kept in the stored click log."""
    stored = totals_text.select("short_id", F.col("count").alias("snapshot_count"))
    joined = stored.join(history_link_clicks(history), "short_id", "full_outer")
    history_clicks = F.coalesce("history_clicks", F.lit(0).cast("long"))
    return joined.select("short_id", "snapshot_count", history_clicks.alias("history_clicks"),
                         (F.col("snapshot_count") - history_clicks).alias("gap"))


def click_history_dedup(history: DataFrame) -> DataFrame:
    """The stored click log with one row per click id (repeats are identical rows)."""
    return history.distinct()


def visitor_sessions(messages: DataFrame, pause: str = "30 minutes", bucket_seconds: int = 3600) -> DataFrame:
    """Each address's clicks over all links, cut into visits by pauses longer than ``pause``.

    Visits are first cut inside each (address, hour), so a busy address is never sorted in one task; then the
    pieces of an address, few per hour, are joined where no pause lies between them.
    """
    clicks = accepted_rows(messages, ["event_ts", "short_id", "ip_address"]).where("ip_address is not null").withColumn(
        "bucket", floor_micros(F.col("event_ts"), bucket_seconds * MICROS_PER_SECOND))
    clicks = distinct_positions(clicks, ["ip_address", "bucket"])
    longest = F.expr(f"interval {pause}")
    in_bucket = Window.partitionBy("ip_address", "bucket").orderBy("event_ts")
    starts = F.coalesce(F.col("event_ts") > F.lag("event_ts").over(in_bucket) + longest, F.lit(False)).cast("int")
    pieces = clicks.withColumn("starts", starts).withColumn("piece", F.sum("starts").over(in_bucket)).groupBy("ip_address", "bucket", "piece").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count("*").alias("clicks"), F.collect_set("short_id").alias("links"))
    of_address = Window.partitionBy("ip_address").orderBy("first")
    pieces = pieces.withColumn("starts", F.coalesce(F.col("first") > F.lag("last").over(of_address) + longest, F.lit(True)).cast("int"))
    visits = pieces.withColumn("visit", F.sum("starts").over(of_address)).groupBy("ip_address", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("links")))).cast("long").alias("links"))
    return visits.drop("visit")


def url_parameter(url: Column, name: str) -> Column:
    """First value of a query parameter, exactly as written; "" without a value, null without the parameter."""
    query = F.concat(F.lit("&"), F.regexp_extract(url, r"(?s)^[^?]*\?([^#]*)", 1), F.lit("&"))
    found = query.rlike(f"&{name}[=&]")
    return F.when(found, F.regexp_extract(query, f"&{name}(?:=([^&]*))?&", 1))


def campaign_clicks(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Clicks, links and visitors per campaign, named by the tags in the target URLs of all clicks on record."""
    columns = ["short_id", "ip_address", "long_url"]
    clicks = accepted_messages(messages, columns).select(*columns).unionByName(history.select("id", *columns).distinct().drop("id"))
    tags = ["utm_source", "utm_medium", "utm_campaign"]
    tagged = clicks.select("short_id", "ip_address", *[url_parameter(F.col("long_url"), t).alias(t) for t in tags])
    return tagged.groupBy(*tags).agg(F.count("*").alias("clicks"), F.countDistinct("short_id").alias("links"),
                                     F.countDistinct("ip_address").alias("visitors"))
