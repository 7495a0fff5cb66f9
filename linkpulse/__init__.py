"""linkpulse: click analytics for short links on Apache Spark.

Click messages (one JSON object per click on a short link) are decoded,
enriched into click-log rows, counted per link in 10 second tumbling windows
with country and referer histograms, and folded into running per-link totals.
Every step is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so the same code serves batch backfills and Structured Streaming.

Subpackages:

* ``sources``   -- readers for the message archive, message streams and stored tables
* ``functions`` -- column expressions: decoding, click ids, time buckets, JSON maps
* ``operators`` -- DataFrame operators: enrichment, windows, totals, reports, sketches
* ``sinks``     -- idempotent writers for the click log, quarantine and totals tables
* ``plans``     -- whole batch jobs: backfill, fan-out, daily merges, upsert staging
* ``streaming`` -- the continuous click job and its event-time and live variants
"""

__version__ = "0.1.0"
