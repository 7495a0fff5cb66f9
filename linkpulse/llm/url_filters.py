"""Judge web captures by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored
from linkpulse.llm.urls import url_host

#: Parts into which the captures of one domain are dealt.
SPREAD = 16


def domains(url: Column) -> Column:
    """The host of a URL and all its parent domains; none if the URL has no readable host."""
    labels = F.split(url_host(url), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which a domain is listed, from dated changes (``domain``, ``changed_at``, ``listed``).

    A change holds from its time to the next change of the same domain; the last one holds for good.
    Of changes at the same time the one that lists the domain wins.  Rows with a null are ignored.
    """
    changes = entries.where("domain is not null and changed_at is not null and listed is not null").groupBy(
        F.lower("domain").alias("domain"), "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(W.partitionBy("domain").orderBy("changed_at"))
    return changes.withColumn("until", until).where("listed").select("domain", F.col("changed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked_by`` and ``listed_since`` to each capture (``url``, ``fetched_at``).

    They name the shortest listed domain that covers the capture's host at the moment of the fetch, and are
    null where no list entry was in force.  Entries are as in ``validity``.  Captures with a null URL or time are not
    blocked.  Repeated rows are kept; existing columns of the new names are replaced.
    """
    listed = stored(validity(entries), "url-filter-intervals")
    captures = captures.drop("blocked_by", "listed_since")
    seen = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    # A popular parent domain is asked about by many captures, so these are dealt over SPREAD copies of the short list.
    asked = seen.select("url", "fetched_at", F.pmod(F.xxhash64("url"), F.lit(SPREAD)).alias("part"), F.explode(domains(F.col("url"))).alias("domain"))
    copies = listed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    active = asked.join(copies, ["domain", "part"]).where("since <= fetched_at and (until is null or fetched_at < until)")
    verdicts = active.groupBy("url", "fetched_at").agg(F.min(F.struct(F.length("domain"), "domain", "since")).alias("hit"))
    verdicts = stored(verdicts.select("url", "fetched_at", F.col("hit.domain").alias("blocked_by"), F.col("hit.since").alias("listed_since")), "url-filter-verdicts")
    return captures.join(verdicts, ["url", "fetched_at"], "left").select(*captures.columns, "blocked_by", "listed_since")
