"""Reports on the people behind the clicks, over the stored click log and new messages together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.referer import referer_host
from linkpulse.functions.time import MICROS_PER_SECOND, floor_micros, utc_day
from linkpulse.operators.messages import accepted_messages

#: What a user agent contains, in the order in which it is asked, and what that says.
SYSTEMS = {"iPhone": "iOS", "iPad": "iOS", "Android": "Android", "Windows": "Windows", "Macintosh": "macOS", "Linux": "Linux"}
BROWSERS = {"Edg": "Edge", "OPR/": "Opera", "Firefox/": "Firefox", "Chrome/": "Chrome", "Safari/": "Safari"}
AUTOMATIC_AGENTS = "(?i)bot|crawler|spider|preview|curl/|python-requests"


def all_clicks(history: DataFrame, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``timestamp`` and ``columns`` of every click: distinct ids of the click log, and accepted messages that are not in it yet."""
    new = accepted_messages(messages, ["event_ts", *columns]).select(F.col("event_ts").alias("timestamp"), *columns)
    return history.select("id", "timestamp", *columns).distinct().drop("id").unionByName(new)


def first_contained(text: Column, names: dict[str, str]) -> Column:
    """The name of the first key that ``text`` contains, or null."""
    return F.coalesce(*[F.when(text.contains(part), F.lit(name)) for part, name in names.items()])


def link_audience(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Clicks of each link by referring site, operating system and browser, with their share of the link's clicks.

    A click has one value in each dimension, null where nothing is known, so each dimension adds up to all clicks.
    """
    clicks, agent = all_clicks(history, messages, ["short_id", "referer", "user_agent"]), F.col("user_agent")
    values = {"site": referer_host(F.col("referer")), "system": first_contained(agent, SYSTEMS), "browser": first_contained(agent, BROWSERS)}
    entries = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()]))
    counts = clicks.select("short_id", entries).groupBy("short_id", "dimension", "value").agg(F.count("*").alias("clicks"))
    return counts.withColumn("share", F.col("clicks") / F.sum("clicks").over(Window.partitionBy("short_id", "dimension")))


def valid_click_totals(history: DataFrame, messages: DataFrame, fast_seconds: int = 2, bucket_seconds: int = 60) -> DataFrame:
    """Clicks per link and day: valid ones, those of programs, and repeats within ``fast_seconds`` of the click before.

    Repeats are looked for among the clicks of one address and user agent on one link, minute by minute, so that a busy client is
    never sorted in one task.  A click in the last seconds of a minute is also shown to the next one.
    """
    clicks = all_clicks(history, messages, ["short_id", "ip_address", "user_agent"])
    fast, bucket, at = fast_seconds * MICROS_PER_SECOND, bucket_seconds * MICROS_PER_SECOND, F.unix_micros("timestamp")
    automatic = F.coalesce(F.col("user_agent").rlike(AUTOMATIC_AGENTS), F.lit(False))
    clicks = clicks.withColumns({"at": at, "automatic": automatic, "minute": floor_micros(F.col("timestamp"), bucket)})
    clicks = clicks.withColumn("can_repeat", ~F.col("automatic") & F.col("ip_address").isNotNull())
    # Clicks that cannot be repeats need no neighbours: their own time deals them over all tasks.
    own = F.struct(F.when(F.col("can_repeat"), F.col("minute")).otherwise(F.col("at")).alias("bucket"), F.lit(True).alias("counts"))
    late = F.when(F.col("can_repeat") & (F.col("at") >= F.col("minute") + bucket - fast),
                  F.struct((F.col("minute") + bucket).alias("bucket"), F.lit(False).alias("counts")))
    shown = clicks.select("*", F.inline(F.array_compact(F.array(own, late))))
    before = F.lag("at").over(Window.partitionBy("short_id", "ip_address", "user_agent", "bucket").orderBy("at"))
    repeat = F.col("can_repeat") & F.coalesce(F.col("at") - before <= fast, F.lit(False))
    judged = shown.withColumn("repeat", repeat).where("counts")
    return judged.groupBy("short_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("clicks"), F.count_if(~F.col("automatic") & ~F.col("repeat")).alias("valid_clicks"),
        F.count_if("automatic").alias("automatic_clicks"), F.count_if("repeat").alias("repeat_clicks"))


def visitor_retention(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Visitors (client addresses) grouped by the week of their first click, and how many of them clicked in each week since."""
    clicks = all_clicks(history, messages, ["ip_address"]).where("ip_address is not null")
    weeks = clicks.groupBy("ip_address", F.trunc(utc_day(F.col("timestamp")), "week").alias("week")).agg(F.count("*").alias("clicks"))
    weeks = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("ip_address")))
    groups = weeks.groupBy("first_week", "week").agg(F.count("*").alias("visitors"), F.sum("clicks").alias("clicks"))
    everyone = F.max(F.when(F.col("week") == F.col("first_week"), F.col("visitors"))).over(Window.partitionBy("first_week"))
    return groups.withColumn("share", F.col("visitors") / everyone)
