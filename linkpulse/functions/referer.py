"""Referring host of a raw referer URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def referer_host(referer: Column) -> Column:
    """Lower-cased host of a referer URL, folding case, paths and queries together.

    White space around the referer is removed; the host is the text after the
    first ``://`` up to the first ``/``, ``?``, ``#``, ``:`` or the end.  Null
    when the referer is null or empty, has no ``://``, or the host text is empty.
    No punycode conversion is done.
    """
    trimmed = F.regexp_replace(referer, r"(?U)^\s+|\s+$", "")
    host = F.regexp_extract(trimmed, r"(?s)^.*?://([^/?#:]*)", 1)
    return F.when(trimmed.contains("://") & (host != ""), F.lower(host))
