"""Message jobs against the brute-force oracle in brute.py, on the sample and odd tables."""

import json

import pytest

import brute
from lapidary.plans import messages as M
from lapidary.plans import profiles as P


def _tables(request, name):
    return request.getfixturevalue(name)


@pytest.fixture(params=["sf01", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_routes_match_oracle(spark, tables_dir):
    want = {}
    for r in brute.distinct_messages(tables_dir):
        route, obj, _ = brute.parse(r["data"])
        dev = obj.get("device_id") if route == "profile" else None
        want[r["message_id"]] = (r["seq"], route, obj is not None, dev)
    got = {r.message_id: (r.seq, r.route, r.archived, r.device_id)
           for r in M.message_routes(spark, tables_dir).collect()}
    assert got == want


def test_defaults_only_fill_absent_keys(spark, tables_dir):
    want = {}
    for r in brute.distinct_messages(tables_dir):
        route, obj, _ = brute.parse(r["data"])
        if obj is not None:
            added = sorted(k for k in brute.DEFAULTS if k not in obj)
            want[r["message_id"]] = (brute.with_defaults(obj), added)
    got = {r.message_id: (json.loads(r.payload), list(r.added))
           for r in M.fill_event_defaults(spark, tables_dir).collect()}
    assert got == want


def test_enrich_country_matches_oracle(spark, tables_dir):
    ranges = brute.Ranges(tables_dir)
    want = {}
    for r in brute.distinct_messages(tables_dir):
        route, obj, _ = brute.parse(r["data"])
        if obj is None:
            continue
        ip = obj.get("ip") if isinstance(obj.get("ip"), str) else None
        row = ranges.lookup(ip)
        want[r["message_id"]] = (ip, row and row["country_code"], row and row["country_name"])
    got = {r.message_id: (r.ip, r.country_code, r.country)
           for r in M.enrich_country(spark, tables_dir).collect()}
    assert got == want


def test_latest_five_matches_oracle(spark, tables_dir):
    ranges = brute.Ranges(tables_dir)
    per_device = {}
    for r in brute.distinct_messages(tables_dir):
        route, obj, _ = brute.parse(r["data"])
        if route != "profile":
            continue
        row = ranges.lookup(obj.get("ip") if isinstance(obj.get("ip"), str) else None)
        coll = obj.get("collection") if isinstance(obj.get("collection"), str) else None
        per_device.setdefault(obj["device_id"], []).append(
            (brute.time_stamp(obj), r["seq"], coll, row and row["country_name"]))
    want = set()
    for dev, evs in per_device.items():
        evs.sort(key=lambda e: (e[0] is None, -(e[0] or 0), e[1]))
        for pos, (ts, seq, coll, country) in enumerate(evs[:5], 1):
            want.add((dev, pos, seq, ts, coll, country))
    got = {tuple(r) for r in P.latest_five_per_device(spark, tables_dir).collect()}
    assert got == want


def test_range_bounds_convert_exactly(spark):
    import random

    from lapidary.functions import ip as IP

    rng = random.Random(7)
    cases = [(6, str(2 ** 128 - 1)), (6, str(2 ** 128)), (4, str(2 ** 32 - 1)), (4, str(2 ** 32)), (6, "0"),
             (4, "0"), (6, "00012"), (6, "9" * 39), (6, "9" * 40), (4, "12a"), (6, str(2 ** 64)), (6, str(10 ** 20))]
    cases += [(6, str(rng.getrandbits(128))) for _ in range(500)] + [(4, str(rng.getrandbits(32))) for _ in range(500)]

    def exact(text, family):
        width = {4: 8, 6: 32}[family]
        if not text.isdigit() or int(text) >= 16 ** width:
            return None
        return format(int(text), "0%dx" % width)

    df = spark.createDataFrame(cases, "family int, t string")
    got = IP.with_decimal_key(df, "t", "family", "k").collect()
    assert all(r.k == exact(r.t, r.family) for r in got)


def test_kafka_records_become_messages(spark):
    import datetime

    from lapidary.operators import ingest
    from lapidary.sources import broker

    # Records made up for the test, in Kafka's record shape.
    when = datetime.datetime(2024, 3, 1, 12, 0, 0)
    rows = [(b"dev-1", b'{"device_id":"dev-1"}', "events", 0, 7, when),
            (b"dev-2", b'{"device_id":"dev-2"} x', "events", 3, 7, when),
            (None, None, "events", 1, 8, when)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = ingest.parse_messages(broker.as_messages(records)).select("seq", "message_id", "ordering_key", "route")
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        (7 * 65536, "events/0/7", "dev-1", "profile"),
        (7 * 65536 + 3, "events/3/7", "dev-2", "unparsed"),
        (8 * 65536 + 1, "events/1/8", None, "unparsed")])
