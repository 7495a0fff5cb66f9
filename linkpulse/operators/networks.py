"""Find the country of client addresses in a table of networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.addresses import address_bits


def network_prefixes(networks: DataFrame) -> DataFrame:
    """``(prefix, country)`` of ``networks`` (``network`` as address/length, ``country``); unreadable ones are left out.

    Of several countries for one network the first in the alphabet counts.
    """
    bits, length = address_bits(F.substring_index("network", "/", 1)), F.substring_index("network", "/", -1).try_cast("int")
    fits = (length >= 0) & (length < F.length(bits))
    return (networks.select(F.when(fits, F.left(bits, length + 1)).alias("prefix"), "country")
            .where("prefix is not null").groupBy("prefix").agg(F.min("country").alias("country")))


def locate(clicks: DataFrame, networks: DataFrame) -> DataFrame:
    """``clicks`` with ``country`` set to that of the smallest network holding ``ip_address``; null where none does.

    Each address is looked up once, by equality with its own first bits at each network length in use (161 lengths at
    most), so nested networks need no range join and a busy address costs no more than others.
    """
    prefixes = network_prefixes(networks)
    lengths = [row[0] for row in prefixes.select(F.length("prefix")).distinct().collect()]
    addresses = clicks.select("ip_address").where("ip_address is not null").distinct().withColumn("bits", address_bits(F.col("ip_address")))
    asked = addresses.where("bits is not null").select("ip_address", "bits", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"))
    asked = asked.where(F.length("bits") >= F.col("length")).select("ip_address", "length", F.left("bits", F.col("length")).alias("prefix"))
    found = asked.join(prefixes, "prefix").groupBy("ip_address").agg(F.max_by("country", "length").alias("found"))
    return clicks.join(found, "ip_address", "left").withColumn("country", F.col("found")).select(*clicks.columns)
