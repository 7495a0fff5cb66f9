"""Hosts of URLs as they occur on the web, well-formed or not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme, user and then the host, which is in brackets if it is an IPv6 address; browsers read a backslash as a slash.
HOST = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^:/?#\\\s]*)"


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL without user and port; null if there is none.

    Only the part before the path counts, so characters that a strict parser rejects elsewhere do no harm.
    Underscores and non-ASCII letters are kept; no punycode conversion is done.
    """
    return F.lower(F.nullif(F.regexp_extract(url, HOST, 1), F.lit("")))
