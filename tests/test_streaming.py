"""Streaming jobs: stream equals batch, restarts lose and repeat nothing, sinks read back."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import brute
from lapidary.sources import tables
from lapidary.streaming.envelopes import start_envelope_ingest
from lapidary.streaming.profile_store import ProfileStore


@pytest.fixture(scope="module")
def small(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _landing(tables_dir, parts):
    """A landing folder holding the messages table cut into ``parts`` files by seq."""
    rows = pq.read_table(f"{tables_dir}/messages.parquet").sort_by("seq")
    folder = tempfile.mkdtemp(prefix="landing-")
    step = -(-rows.num_rows // parts)
    files = []
    for i in range(parts):
        files.append((f"{folder}/messages-{i}.parquet", rows.slice(i * step, step)))
    return folder, files


def test_defaults_file_is_applied(spark, scratch):
    from lapidary.operators import ingest

    path = f"{scratch}/defaults.json"
    with open(path, "w") as f:
        f.write('{"show_recommendation": "false", "recommendation": true, "currency": "EUR"}')
    defaults = tables.read_defaults(spark, path)
    rows = [(1, "m1", None, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), b'{"device_id":"d","currency":null}')]
    df = spark.createDataFrame(rows, tables.MESSAGE_SCHEMA)
    got = ingest.add_defaults(ingest.parse_messages(df), defaults=defaults).collect()[0]
    assert json.loads(got.payload) == {"device_id": "d", "currency": None, "show_recommendation": "false",
                                       "recommendation": True}
    assert list(got.added) == ["recommendation", "show_recommendation"]


def _brute_latest(rows, n=5):
    """Newest n per device: time_stamp descending with nulls last, then seq ascending."""
    by_device = {}
    for r in rows:
        by_device.setdefault(r[0], []).append(r)
    out = set()
    for device, acts in by_device.items():
        acts.sort(key=lambda a: (a[1] is None, -(a[1] or 0), a[2]))
        out |= {(device, pos + 1, a[2], a[1]) for pos, a in enumerate(acts[:n])}
    return out


def test_profile_store_batches_are_exact_and_idempotent(spark, scratch):
    # Small rows built for the test: a stored device with six activities and a
    # tied time_stamp, a stored row without a device id, and a new device.
    base_schema = "profile_oid string, device_id string, activities array<struct<time_stamp:bigint,seq:bigint,country:string,payload:string>>"
    stored = [(100 + i, i, "A", "{}") for i in range(6)] + [(103, 50, "A", "{}")]
    base = spark.createDataFrame([("p1", "d1", stored), ("p2", None, [(1, 1, None, "{}")])], base_schema)
    events_schema = "device_id string, time_stamp bigint, seq bigint, country string, payload string"
    batch0 = [("d1", 104, 60, "B", "{}"), ("d1", None, 61, None, "{}"), ("d2", 7, 62, None, "{}"),
              ("d2", 7, 62, None, "{}")]
    store = ProfileStore(spark, base, f"{scratch}/log")
    store.apply(spark.createDataFrame(batch0, events_schema), 0)
    store.apply(spark.createDataFrame(batch0, events_schema), 0)
    store.apply(spark.createDataFrame([], events_schema), 1)
    assert sorted(os.listdir(f"{scratch}/log")) == ["batch=0"]
    ops = {r.device_id: r.op for r in store.log().collect()}
    assert ops == {"d1": "update", "d2": "insert"}
    pool = [("d1", t, s) for t, s, _, _ in stored] + [(d, t, s) for d, t, s, _, _ in batch0]
    got = {tuple(r) for r in store.ranked().select("device_id", "pos", "seq", "time_stamp").collect()}
    assert got == _brute_latest(pool)


def test_profile_store_folds_its_buckets(spark, scratch):
    # Made-up activities of thirty devices in many batches, one of which runs twice; the store is opened anew midway.
    rng = random.Random(8)
    base_schema = "profile_oid string, device_id string, activities array<struct<time_stamp:bigint,seq:bigint,country:string,payload:string>>"
    stored = [(f"p{i}", f"d{i % 20}", [(rng.randint(0, 99), i, "A", "{}")] if i % 5 else []) for i in range(30)]
    base = spark.createDataFrame(stored, base_schema)
    pool = [(device, a[0], a[1]) for _, device, activities in stored for a in activities]
    known = {device for _, device, _ in stored}
    store, opened = ProfileStore(spark, base, f"{scratch}/store", buckets=4, fold_after=3), []
    for batch in range(10):
        events = [(f"d{rng.randint(0, 29)}", rng.randint(0, 99), 100 * (batch + 1) + i, None, "{}") for i in range(6)]
        for _ in range(1 + (batch in (2, 5))):
            if batch == 5:
                store = ProfileStore(spark, base, f"{scratch}/store", fold_after=3)
            written = store.apply(spark.createDataFrame(events, "device_id string, time_stamp bigint, seq bigint, country string, payload string"), batch)
            touched = {device for device, *_ in events}
            assert {(r.device_id, r.op) for r in written.collect()} == {(d, "update" if d in known else "insert") for d in touched}
        known |= touched
        pool += [event[:3] for event in events]
        opened.append(len(store.folders(list(range(4)))[1]))
        assert {tuple(r) for r in store.ranked().select("device_id", "pos", "seq", "time_stamp").collect()} == _brute_latest(pool)
    assert store.buckets == 4 and max(opened) <= 4 * 2 and store.snapshots[0] != {-1}


def test_profile_store_shuffles_only_profiles_near_a_batch(spark, scratch, monkeypatch):
    # Made-up profiles of 20,000 devices, of which each batch touches a hundred.
    from lapidary.streaming import profile_store
    base = spark.range(20000).selectExpr("concat('p', id) AS profile_oid", "concat('d', id) AS device_id",
                                         "array(struct(id AS time_stamp, id AS seq, 'A' AS country, '{}' AS payload)) AS activities")
    events = spark.range(0, 20000, 200).selectExpr("concat('d', id) AS device_id", "id + 1 AS time_stamp",
                                                   "id + 20000 AS seq", "'A' AS country", "'{}' AS payload")
    plans, newest = [], profile_store._newest

    def noted(versions):
        plans.append(versions._jdf.queryExecution().executedPlan().toString())
        return newest(versions)

    monkeypatch.setattr(profile_store, "_newest", noted)
    store, limit = ProfileStore(spark, base, f"{scratch}/store"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if a batch had too many devices to broadcast
    try:
        for batch in range(2):
            assert {r.op for r in store.apply(events, batch).collect()} == {"update"}
    finally:
        spark.conf.set(limit, before)
    assert len(plans) == 2 and all("BroadcastHashJoin" in plan for plan in plans)
    near = {r.device_id for r in profile_store.likely_versions(base, events.select("device_id")).collect()}
    assert {f"d{i}" for i in range(0, 20000, 200)} <= near and len(near) < 110


def test_profile_changes_keep_the_fields_asked_for(spark, scratch):
    # A made-up stored device with two activities, and one event of it.
    base = spark.createDataFrame([("p1", "d1", [(1, 1, "A", "{}"), (2, 2, None, "{}")])],
                                 "profile_oid string, device_id string, "
                                 "activities array<struct<time_stamp:bigint,seq:bigint,country:string,payload:string>>")
    store = ProfileStore(spark, base, f"{scratch}/store")
    store.apply(spark.createDataFrame([("d1", 3, 3, "B", "[]")], "device_id string, time_stamp bigint, seq bigint,"
                                      " country string, payload string"), 0)
    whole, part = store.changes().first(), store.changes(["seq", "country"]).first()
    assert [tuple(a) for a in whole.before] == [(2, 2, None, "{}"), (1, 1, "A", "{}")]
    assert [tuple(a) for a in whole.activities] == [(3, 3, "B", "[]"), *map(tuple, whole.before)]
    assert [a.asDict() for a in part.before] == [{"seq": 2, "country": None}, {"seq": 1, "country": "A"}]


def test_seen_keys_pass_each_id_once(spark, scratch):
    # Made-up ids in five batches; each batch runs twice, as after a failure.
    from lapidary.streaming.seen import SeenKeys
    from pyspark.sql import functions as F
    rng = random.Random(4)
    passed, expected, seq = {}, {}, 0
    for number in range(5):
        rows = []
        for _ in range(60):
            seq += 1
            rows.append((f"id{rng.randint(0, 120)}", seq, "payload"))
        rng.shuffle(rows)
        first = {}
        for key, order, _ in rows:
            if key not in expected:
                first[key] = min(order, first.get(key, order))
        expected |= first
        batch = spark.createDataFrame(rows, "key_id string, seq long, part string")
        for _ in range(2):
            seen = SeenKeys(spark, f"{scratch}/seen", "key_id", "seq", F.length("key_id"))
            found = seen.first_deliveries(batch, number)
            assert found.columns == batch.columns and {r.key_id: r.seq for r in found.collect()} == first
            assert found.count() == len(first)
        passed |= first
    assert passed == expected


def test_seen_keys_read_only_times_near_a_batch(spark, scratch):
    # Made-up ids: a batch a minute, and in the last one copies of the first id and of one without a time.
    from lapidary.streaming.seen import SeenKeys, covering_spans
    from pyspark.sql import functions as F
    seen = SeenKeys(spark, f"{scratch}/seen", "id", "seq", F.col("at").cast("timestamp").cast("date"), F.col("at"))

    def batch(rows):
        return spark.createDataFrame(rows, "id string, seq long, at long")

    for n in range(6):
        rows = [(f"{n}-{i}", n * 100 + i, 60 * n + i) for i in range(20)] + [(f"{n}-none", n * 100 + 99, None)]
        assert seen.first_deliveries(batch(rows), n).count() == 21
    again = batch([("0-3", 1000, 3), ("5-3", 1001, 303), ("2-none", 1002, None), ("new", 1003, 304), ("new", 1004, 304)])
    assert [r.seq for r in seen.first_deliveries(again, 6).collect()] == [1003]
    near = seen.nearby(batch([("x", 1, 125)]).withColumn("part", F.lit("1970-01-01")), 7)
    assert [r.key for r in near.collect()] == ["2-5"]
    assert covering_spans([(9, 9), (1, 2), (4, 5), (30, 31)], 2) == [(1, 9), (30, 31)] and covering_spans([]) == []


def _late_batches(small):
    """The messages in four landing files; the last also holds a made-up message of a week before and a redelivery."""
    rows = pq.read_table(f"{small}/messages.parquet").sort_by("publish_ts")
    late = rows.slice(rows.num_rows - 1, 1).to_pylist()[0]
    late |= {"seq": 10 ** 9, "message_id": "late", "publish_ts": late["publish_ts"] - dt.timedelta(days=7)}
    again = rows.slice(0, 1).to_pylist()[0] | {"seq": 10 ** 9 + 1}
    step = -(-rows.num_rows // 3)
    return [*(rows.slice(i * step, step) for i in range(3)), pa.Table.from_pylist([late, again], schema=rows.schema)]


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        tables.stream_table(spark, scratch, "messages", tables.MESSAGE_SCHEMA)


def test_envelope_without_publish_time_counts_once(spark, scratch):
    """Two made-up deliveries of one message, days apart, in two batches."""
    folder = tempfile.mkdtemp(prefix="landing-")
    body = json.dumps({"message": {"messageId": "m1", "data": "e30="}})
    for i in range(2):
        row = (i, dt.datetime(2024, 3, 9 - 5 * i), body)
        spark.createDataFrame([row], tables.ENVELOPE_SCHEMA).write.parquet(f"{folder}/envelopes-{i}.parquet")
        stream = tables.stream_table(spark, folder, "envelopes", tables.ENVELOPE_SCHEMA)
        start_envelope_ingest(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert [r.delivery_id for r in spark.read.parquet(f"{scratch}/out").collect()] == [0]


def _minute_by_minute(spark, count):
    """Made-up messages, one a minute; every fourth lacks a device."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"m{i}", None, start + dt.timedelta(minutes=i), start, b'{"device_id":"d"}' if i % 4 else b"{}")
            for i in range(count)]
    return spark.createDataFrame(rows, tables.MESSAGE_SCHEMA)
