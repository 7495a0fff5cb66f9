"""Column helpers: click ids, JSON count maps, referer hosts, UTC buckets."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from linkpulse.functions.ids import CLICK_ID_NAMESPACE, click_id_from_position
from linkpulse.functions.json_maps import map_to_json, parse_count_map
from linkpulse.functions.referer import referer_host
from linkpulse.functions.time import hour_start, utc_day, window_start


def test_click_ids_are_uuid3_of_the_position(spark):
    rows = [(p, o) for p in (0, 3, 11) for o in (0, 1, 2_999_999, 9_000_000_001)]
    df = spark.createDataFrame(rows, "p int, o bigint")
    got = {(r.p, r.o): r.id for r in df.select("p", "o", click_id_from_position(F.col("p"), F.col("o")).alias("id")).collect()}
    for (p, o), value in got.items():
        assert value == str(uuid.uuid3(CLICK_ID_NAMESPACE, f"click_events:{p}:{o}"))
    assert len(set(got.values())) == len(rows)


def test_map_to_json_sorts_keys_and_escapes(spark):
    df = spark.createDataFrame(
        [({"b": 2, "a": 1, "é": 3, 'q"\\': 4, "tab\t": 5, "": 6},), ({},), (None,)],
        "m map<string,bigint>")
    got = [r.j for r in df.select(map_to_json(F.col("m")).alias("j")).collect()]
    assert got[0] == '{"":6,"a":1,"b":2,"q\\"\\\\":4,"tab\\t":5,"é":3}'
    assert got[1] == "{}" and got[2] == "{}"


def test_parse_count_map_validates(spark):
    texts = ['{"a": 1, "b ": 2}', "{}", '{"a": 1.5}', '{"a": null}', '[1]', 'nope', '{"\\u00e9": 7}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(parse_count_map(F.col("t")).alias("m")).collect()]
    assert got[0] == {"a": 1, "b ": 2}
    assert got[1] == {}
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None
    assert got[6] == {"é": 7}
    assert got[7] is None


def test_referer_host(spark):
    cases = {
        "https://Example.COM/path?q=1": "example.com",
        "  http://m.example.org:8080/x ": "m.example.org",
        "android-app://com.example.reader/": "com.example.reader",
        "https://ПРИМЕР.example/новости": "пример.example",
        "https://a.example#frag": "a.example",
        "no-scheme.example/path": None,
        "https:///path": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.h for r in df.select("r", referer_host(F.col("r")).alias("h")).collect()}
    assert got == cases


def test_utc_buckets_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(utc_day(F.col("t")).alias("d"),
                        F.unix_micros(hour_start(F.col("t"))).alias("h"),
                        F.unix_micros(window_start(F.col("t"))).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2026, 3, 2)
    assert row.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.w == int(dt.datetime(2026, 3, 2, 23, 59, 50, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
