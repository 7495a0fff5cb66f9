"""Addresses and networks against the standard library, and the jobs that look after written tables."""

import datetime as dt
import ipaddress
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkpulse import jobs
from linkpulse.functions.addresses import address_bits, shortened_address
from linkpulse.operators.networks import locate
from linkpulse.operators.visitors import valid_click_totals
from linkpulse.schemas import CLICK_HISTORY_SCHEMA, MESSAGE_SCHEMA
from linkpulse.sinks.daily_log import LOG_FIELDS, DailyClickLog

from compare import normalize

UTC = dt.timezone.utc
# Addresses made up for the test, valid and invalid.
ADDRESSES = ["10.1.2.3", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", " 1.2.3.4", "1.2.3.4\n", "", "::", "::1", "1::",
             "2001:DB8:0:0:1::", "2001:db8::0001", "2001:0db8:0000:0000:0000:0000:0000:0001", "a:0:b::1", "0:0:5:1::", "0:a::", "1:2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7::8", "1:2:3", "1::2::3", ":::", ":1::", "1:::2", "12345::", "g::", "::ffff:10.1.2.3",
             "64:ff9b::1.2.3.4", "::1.2.3.256", "1.2.3.4::", "1:2:3:4:5:6:1.2.3.4", "host", None]


def parsed(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_addresses_equal_the_standard_library(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "a string").select(
        "a", address_bits(F.col("a")).alias("bits"), shortened_address(F.col("a")).alias("short")).collect()
    for row in rows:
        address = parsed(row.a)
        if address is None:
            assert (row.bits, row.short) == (None, None), row.a
            continue
        assert row.bits == f"{address.version}{int(address):0{address.max_prefixlen}b}", row.a
        network = ipaddress.ip_network((address, 24 if address.version == 4 else 48), strict=False)
        assert row.short == str(network.network_address), row.a


def test_the_smallest_network_gives_the_country(spark):
    networks = {"10.0.0.0/8": "A", "10.1.0.0/16": "B", "10.1.128.0/17": "C", "10.1.2.3/32": "D", "2001:db8::/32": "E", "2001:DB8:5::/48": "F",
                "0.0.0.0/0": "G", "10.9.0.0/33": "wrong", "10.8.0.0": "wrong", "x/8": "wrong"}
    clicks = [(i, a, "IN") for i, a in enumerate([*ADDRESSES, "10.1.200.1", "10.2.0.1", "10.9.0.1", "10.8.0.0", "2001:db8:5:0::9", "2001:db8:6::"])]
    got = locate(spark.createDataFrame(clicks, "i int, ip_address string, country string"),
                 spark.createDataFrame(list(networks.items()), "network string, country string")).collect()
    usable = {ipaddress.ip_network(n): c for n, c in networks.items() if c != "wrong"}
    for row in got:
        address = parsed(row.ip_address)
        holding = [n for n in usable if address is not None and address in n]
        assert row.country == (usable[max(holding, key=lambda n: n.prefixlen)] if holding else None), row.ip_address
    assert len(got) == len(clicks)
    nowhere = locate(spark.createDataFrame(clicks, "i int, ip_address string, country string"), spark.createDataFrame([], "network string, country string"))
    assert {r.country for r in nowhere.collect()} == {None}


def test_fast_clicks_count_once_across_minutes(spark):
    at = lambda s: dt.datetime(2026, 1, 5, 10, tzinfo=UTC) + dt.timedelta(seconds=s)
    # Clicks made up for the test: a run over the end of a minute, two at once, and clients that never repeat.
    clicks = [("a", 58.5, "i", "u"), ("a", 60.5, "i", "u"), ("a", 62.500001, "i", "u"), ("a", 62.500001, "i", "u"), ("a", 59, "i", None), ("a", 60, "i", None),
              ("a", 59, None, "u"), ("a", 59, None, "u"), ("a", 59, "i", "GoogleBOT"), ("a", 60, "i", "curl/8"), ("b", 59, "i", "u")]
    rows = [(s, at(t), str(k), None, None, "IN", ip, agent, None, None) for k, (s, t, ip, agent) in enumerate(clicks)]
    got = valid_click_totals(spark.createDataFrame(rows, CLICK_HISTORY_SCHEMA), spark.createDataFrame([], MESSAGE_SCHEMA)).collect()
    assert {r.short_id: tuple(r)[2:] for r in got} == {"a": (10, 5, 2, 3), "b": (1, 1, 0, 0)}


def test_daily_log_keeps_few_files_and_replays_change_nothing(spark, scratch):
    day = lambda d, k: dt.datetime(2026, 1, d, 12, 0, k, tzinfo=UTC)
    stored = [("a", day(1, k), f"old{k}", None, None, "IN", None, None, None, None) for k in (0, 1, 1)]
    log = DailyClickLog(spark, scratch, merge_every=3)
    schema = StructType(LOG_FIELDS[:-1])
    for _ in range(2):  # a restart begins nothing anew
        log.start_from(spark.createDataFrame(stored, CLICK_HISTORY_SCHEMA))
    expected = {"old0", "old1"}
    for number in range(8):
        rows = [(0, number * 2 + k, "a", day(1 + k, number), f"new{number}-{k}", None, None, "IN", None, None, None, None) for k in range(2)]
        for _ in range(2):  # every batch is replayed
            log.append(spark.createDataFrame(rows, schema), number)
        expected |= {r[4] for r in rows}
        assert sorted(r.id for r in log.read().collect()) == sorted(expected)
    first = log.read().where(F.col("day") == dt.date(2026, 1, 1))
    scans = [line for line in first._sc._jvm.PythonSQLUtils.explainString(first._jdf.queryExecution(), "formatted").splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and all("2026-01-01" in line for line in scans)  # only that day's folders are read
    newest = [*Path(scratch).glob("merged/upto=5/day=2026-01-01/*.parquet"), *Path(scratch).glob("recent/batch_id=[67]/day=2026-01-01/*.parquet")]
    assert len(newest) == 3  # the merged day and the two batches since
    assert normalize(first.select("id").collect()) == normalize([(i,) for i in expected if i.startswith("old") or i.endswith("-0")])


def test_a_batch_is_added_by_the_tasks_that_hold_it(spark, scratch):
    # Made-up clicks of one day, held by four tasks.
    log = DailyClickLog(spark, scratch)
    clicks = spark.range(8, numPartitions=4).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_FIELDS[:-1] if f.name not in ("id", "timestamp")],
                                                    F.col("id").cast("string").alias("id"), F.timestamp_seconds(F.lit(0)).alias("timestamp"))
    log.append(clicks, 0)
    assert len([*Path(scratch).glob("recent/batch_id=0/day=1970-01-01/*.parquet")]) == 4


def test_files_of_other_days_and_replaced_files_are_not_opened(spark, scratch):
    # Made-up clicks of two days; batches add to the second only, some are empty.  Files that nobody needs are overwritten with text, so opening them fails.
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=UTC)
    spoil = lambda pattern: [path.write_text("not Parquet") for path in Path(scratch).glob(f"{pattern}/*.parquet")]
    log, schema = DailyClickLog(spark, scratch, merge_every=2), StructType(LOG_FIELDS[:-1])
    log.start_from(spark.createDataFrame([("a", day(d), f"old{d}", None, None, "IN", None, None, None, None) for d in (1, 2)], CLICK_HISTORY_SCHEMA))
    assert spoil("merged/upto=-1/day=2026-01-01")
    for number, links in enumerate(("a", "b", "", "", "c")):
        rows = [(0, number, link, day(2), f"new{number}", None, None, "IN", None, None, None, None) for link in links]
        log.append(spark.createDataFrame(rows, schema), number)
    assert spoil("merged/upto=-1/day=2026-01-02") and spoil("recent/batch_id=[01]/day=2026-01-02")
    second = log.read().where(F.col("day") == dt.date(2026, 1, 2))
    assert sorted(r.id for r in second.collect()) == ["new0", "new1", "new4", "old2"]


def test_new_clicks_without_a_time_stay_in_the_log(spark, scratch):
    # Made-up clicks, one of each batch without a time and so without a day.
    log = DailyClickLog(spark, scratch, merge_every=2)
    log.start_from(spark.createDataFrame([], CLICK_HISTORY_SCHEMA))
    for number in range(3):
        rows = [(0, number, "a", at, f"{number}{at is None}", None, None, "IN", None, None, None, None) for at in (None, dt.datetime(2026, 1, 2, tzinfo=UTC))]
        log.append(spark.createDataFrame(rows, StructType(LOG_FIELDS[:-1])), number)
    assert sorted(r.id for r in log.read().collect()) == ["0False", "0True", "1False", "1True", "2False", "2True"]
