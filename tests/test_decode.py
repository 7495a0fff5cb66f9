"""Decoding rules on hand-made payloads, and against the Python model on whole tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import model
from linkpulse.operators.messages import accepted_messages, decode_messages, rejected_messages
from linkpulse.schemas import MESSAGE_SCHEMA
from linkpulse.sources import read_message_archive

TS = dt.datetime(2026, 3, 2, 12, 0, 0)

# (payload, expected reason, expected short_id, expected short_created_by)
CASES = [
    ('{"short_id":"a"}', None, "a", None),
    ('{}', "null_key", None, None),
    ('{"short_id":null}', "null_key", None, None),
    ('{"short_id":"a","extra":1}', "unknown_field", None, None),
    ('{"SHORT_ID":"a"}', "unknown_field", None, None),
    ('{"short_id":"a","short_created_by":"42"}', None, "a", 42),
    ('{"short_id":"a","short_created_by":4.7}', None, "a", 4),
    ('{"short_id":"a","short_created_by":-4.7}', None, "a", -4),
    ('{"short_id":"a","short_created_by":"1001.0"}', None, "a", 1001),
    ('{"short_id":"a","short_created_by":""}', None, "a", None),
    ('{"short_id":"a","short_created_by":null}', None, "a", None),
    ('{"short_id":"a","short_created_by":"x"}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":"n/a"}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":true}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":[1]}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":{"v":1}}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":3000000000}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":"2147483647.9"}', None, "a", 2147483647),
    ('{"short_id":"a","short_created_by":-2147483648}', None, "a", -2147483648),
    ('{"short_id":"a","short_created_by":2147483648}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":1e3}', None, "a", 1000),
    ('{"short_id":"a","short_created_by":".5"}', None, "a", 0),
    ('{"short_id":"a","short_created_by":"-0.9"}', None, "a", 0),
    ('{"short_id":"a","short_created_by":"+7"}', None, "a", 7),
    ('{"short_id":"a","short_created_by":"-2147483648.5"}', None, "a", -2147483648),
    ('{"short_id":"a","short_created_by":"2147483647.99999999999999"}', None, "a", 2147483647),
    ('{"short_id":"a","short_created_by":" 7"}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":"1e400"}', "bad_type", None, None),
    ('{"short_id":"a","short_created_by":"12345678901234567890123456789012345678901"}', "bad_type", None, None),
    ('{"short_id":12}', None, "12", None),
    ('{"short_id":1.50}', None, "1.50", None),
    ('{"short_id" : 1e3}', None, "1e3", None),
    ('{"short_id":"1.5","long_url":"\\"short_id\\":1.50"}', None, "1.5", None),
    ('{"short_id":"a","short_created_by":2147483647.99999999999999999}', None, "a", 2147483647),
    ('{"short_id":{"x":1}}', None, '{"x":1}', None),
    ('{"short_id":"a","short_id":"b"}', None, "b", None),
    ('{"short_id":"a","short_id":null}', "null_key", None, None),
    ('{"short_id":"a"} junk', None, "a", None),
    ('{"short_id":"a"} \n#', None, "a", None),
    ('  {\n  "short_id": "a\\u00e9"\n}', None, "aé", None),
    ("{'short_id':'a'}", "malformed", None, None),
    ('{"short_id":"a"', "malformed", None, None),
    ('[{"short_id":"a"}]', "malformed", None, None),
    ('null', "malformed", None, None),
    ('', "malformed", None, None),
    (None, "malformed", None, None),
    ('{"short_id":"a\tb"}', "malformed", None, None),
    ('{"short_id":"a","referer":NaN}', "malformed", None, None),
    ('{"short_id":"a",}', "malformed", None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, TS, None, value) for i, (value, *_rest) in enumerate(CASES)]
    # A repeated position: the same row stored twice must count once.
    rows.append(rows[0])
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return messages, {r.topic_offset: r for r in decode_messages(messages).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_case(decoded, index):
    value, reason, short_id, creator = CASES[index]
    row = decoded[1][index]
    assert row.reason == reason, value
    assert model.decode(value)[0] == reason, value
    if reason is None:
        assert row.short_id == short_id
        assert row.short_created_by == creator
        assert model.decode(value)[1]["short_id"] == short_id


def test_accepted_and_rejected_partition_positions(decoded):
    messages, _ = decoded
    accepted = {r.topic_offset for r in accepted_messages(messages, ["short_id"]).collect()}
    rejected = {r.topic_offset for r in rejected_messages(messages).collect()}
    assert not accepted & rejected
    assert accepted | rejected == set(range(len(CASES)))
    assert accepted_messages(messages, ["short_id"]).count() == len(accepted)


def test_decode_matches_model_on_odd_table(spark, data_dir):
    path = f"{data_dir}/odd/click_messages.parquet"
    want = {}
    for r in pq.read_table(path).to_pylist():
        reason, fields = model.decode(r["value"])
        want[(r["topic_partition"], r["topic_offset"])] = (reason, fields)
    got = {}
    for r in decode_messages(read_message_archive(spark, path)).collect():
        d = r.asDict()
        fields = None if d["reason"] else {k: d[k] for k in model.FIELDS}
        got[(d["topic_partition"], d["topic_offset"])] = (d["reason"], fields)
    assert got == want


def test_archive_is_spread_only_on_request(spark, data_dir):
    path = f"{data_dir}/odd/click_messages.parquet"
    plain, spread = read_message_archive(spark, path), read_message_archive(spark, path, partitions=5)
    assert spread.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))
