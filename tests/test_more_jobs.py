"""More jobs against brute-force Python versions, exact round trips or held-out accuracy."""

import collections
import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

import brute
from lapidary.operators import ranges as G
from lapidary.operators import warehouse
from lapidary.plans import analytics as A
from lapidary.plans import graph as GR
from lapidary.plans import history as H
from lapidary.plans import messages as M
from lapidary.plans import recommend as R
from lapidary.plans import stored_profiles as S
from lapidary.plans import warehouse as W

STRICT = ["time_stamp", "ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version", "store_id",
          "local_time", "current_url", "referrer_url", "email_address", "utm_source", "utm_medium", "collection",
          "product_id", "option", "show_recommendation", "recommendation"]


@pytest.fixture(params=["sf01", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def parsed(tables_dir):
    out = []
    for r in brute.distinct_messages(tables_dir):
        route, obj, text = brute.parse(r["data"])
        out.append((r, route, obj))
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_key_conformance(spark, tables_dir):
    want = {}
    for r, route, obj in parsed(tables_dir):
        if obj is None:
            continue
        keys = set(obj) | {"show_recommendation", "recommendation"}
        missing, unknown = sorted(set(STRICT) - keys), sorted(keys - set(STRICT))
        if missing or unknown:
            want[r["message_id"]] = (missing, unknown)
    got = {x.message_id: (list(x.missing), list(x.unknown)) for x in M.event_key_conformance(spark, tables_dir).collect()}
    assert got == want


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def test_infer_schema(spark, tables_dir):
    counts, kinds = collections.Counter(), collections.defaultdict(set)
    for r, route, obj in parsed(tables_dir):
        for k, v in (obj or {}).items():
            counts[k] += 1
            kinds[k].add(_kind(v))
    want = {k: (counts[k], sorted(kinds[k])) for k in counts}
    got = {x.key: (x.messages, list(x.kinds)) for x in M.infer_event_schema(spark, tables_dir).collect()}
    assert got == want


def _scalar_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def test_typed_events(spark, tables_dir):
    want = {}
    for r, route, obj in parsed(tables_dir):
        if obj is None:
            continue
        opt = obj.get("option")
        if isinstance(opt, list):
            cats = [_scalar_text(e.get("category_id")) if isinstance(e, dict) else None for e in opt]
        elif isinstance(opt, dict):
            c = opt.get("category id", opt.get("category_id"))
            cats = [_scalar_text(c)]
        else:
            cats = None
        cart = obj.get("cart_products")
        amounts = [e.get("amount") for e in cart if isinstance(e, dict)] if isinstance(cart, list) else []
        amounts = [a for a in amounts if isinstance(a, int) and not isinstance(a, bool)]
        rec = obj.get("recommendation")
        want[r["message_id"]] = (
            brute.time_stamp(obj), _scalar_text(obj.get("device_id")), _scalar_text(obj.get("collection")),
            _scalar_text(obj.get("utm_source")), rec if isinstance(rec, bool) else None,
            None if cats is None else len(cats), cats, sum(amounts) if amounts else None)
    got = {x.message_id: (x.time_stamp, x.device_id, x.collection, x.utm_source, x.recommendation, x.option_count,
                          None if x.category_ids is None else list(x.category_ids), x.cart_units)
           for x in M.parse_typed_events(spark, tables_dir).collect()}
    assert got == want


def test_failure_rates_and_bots(spark, tables_dir):
    per_hour = collections.defaultdict(collections.Counter)
    per_day = collections.defaultdict(collections.Counter)
    for r, route, obj in parsed(tables_dir):
        hour = _utc(r["publish_ts"]).replace(minute=0, second=0, microsecond=0)
        per_hour[hour]["messages"] += 1
        per_hour[hour][route] += 1
        if obj is not None:
            day = _utc(r["publish_ts"]).date()
            per_day[day]["events"] += 1
            ua = obj.get("user_agent")
            per_day[day]["bots"] += isinstance(ua, str) and "bot" in ua.lower()
    got = {x.hour: (x.messages, x.unparsed, x.invalid_utf8, x.no_device_id)
           for x in M.parse_failure_rate_hourly(spark, tables_dir).collect()}
    want = {h: (c["messages"], c["unparsed"], c["invalid_utf8"], c["no_device_id"]) for h, c in per_hour.items()}
    assert got == want
    got = {x.day: (x.events, x.bot_events) for x in M.bot_traffic_daily(spark, tables_dir).collect()}
    assert got == {d: (c["events"], c["bots"]) for d, c in per_day.items()}


def test_country_traffic_and_multi_country(spark, tables_dir):
    ranges = brute.Ranges(tables_dir)
    traffic = collections.defaultdict(lambda: [0, set()])
    countries = collections.defaultdict(set)
    for r, route, obj in parsed(tables_dir):
        if obj is None:
            continue
        row = ranges.lookup(obj.get("ip") if isinstance(obj.get("ip"), str) else None)
        country = row and row["country_name"]
        key = (_utc(r["publish_ts"]).replace(minute=0, second=0, microsecond=0), country)
        traffic[key][0] += 1
        if route == "profile":
            traffic[key][1].add(obj["device_id"])
            if country is not None:
                countries[obj["device_id"]].add(country)
    got = {(x.hour, x.country): (x.events, x.devices) for x in M.country_hourly_traffic(spark, tables_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in traffic.items()}
    got = {x.device_id: (x.countries, list(x.country_list)) for x in M.multi_country_devices(spark, tables_dir).collect()}
    assert got == {d: (len(c), sorted(c)) for d, c in countries.items() if len(c) >= 2}


def test_clock_skew(spark, tables_dir):
    skews = collections.defaultdict(list)
    for r, route, obj in parsed(tables_dir):
        if route == "profile" and brute.time_stamp(obj) is not None:
            skews[obj["device_id"]].append(brute.time_stamp(obj) - math.floor(r["publish_ts"].timestamp()))
    want = {}
    for d, s in skews.items():
        s.sort()
        med = s[math.ceil(len(s) / 2) - 1]
        if abs(med) > 3600:
            want[d] = (len(s), med)
    got = {x.device_id: (x.events, x.median_skew) for x in M.device_clock_skew(spark, tables_dir).collect()}
    assert got == want


def test_classify_and_merge_profiles(spark, tables_dir):
    stored = collections.defaultdict(list)
    for p in brute.load(tables_dir, "device_profiles"):
        if p["device_id"] is not None:
            stored[p["device_id"]].extend((a["time_stamp"], a["seq"], a["country"]) for a in p["activities"])
    stored_ids = {p["device_id"] for p in brute.load(tables_dir, "device_profiles") if p["device_id"] is not None}
    ranges = brute.Ranges(tables_dir)
    events = collections.defaultdict(list)
    for r, route, obj in parsed(tables_dir):
        if route == "profile":
            row = ranges.lookup(obj.get("ip") if isinstance(obj.get("ip"), str) else None)
            events[obj["device_id"]].append((brute.time_stamp(obj), r["seq"], row and row["country_name"]))
    got = {x.device_id: (x.known, x.events) for x in M.classify_new_vs_known_devices(spark, tables_dir).collect()}
    assert got == {d: (d in stored_ids, len(e)) for d, e in events.items()}
    want = set()
    for d in set(events) & stored_ids:
        pool = sorted(stored[d] + events[d], key=lambda a: (a[0] is None, -(a[0] or 0), a[1]))
        want |= {(d, i, seq, ts, c) for i, (ts, seq, c) in enumerate(pool[:5], 1)}
    assert {tuple(x) for x in M.merge_stored_profiles(spark, tables_dir).collect()} == want


def test_profile_writes_are_logged_once(spark, sf01, scratch):
    stored = {p["device_id"] for p in brute.load(sf01, "device_profiles")} - {None}
    for job in (M.classify_new_vs_known_devices, M.merge_stored_profiles):
        for _ in range(2):
            job(spark, sf01, f"{scratch}/{job.__name__}")
        log = spark.read.parquet(f"{scratch}/{job.__name__}").collect()
        assert len(log) == len({r.device_id for r in log})
        assert all((r.op == "update") == (r.device_id in stored) for r in log)


def test_profile_changes_day_by_day(spark, tables_dir):
    def newest(activities):
        return sorted(activities, key=lambda a: (a[0] is None, -(a[0] or 0), a[1]))[:5]

    current = collections.defaultdict(list)
    known = set()
    for p in brute.load(tables_dir, "device_profiles"):
        if p["device_id"] is not None:
            known.add(p["device_id"])
            current[p["device_id"]] += [(a["time_stamp"], a["seq"]) for a in p["activities"]]
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r, route, obj in parsed(tables_dir):
        if route == "profile":
            days[_utc(r["delivery_ts"]).date()][obj["device_id"]].append((brute.time_stamp(obj), r["seq"]))
    want = set()
    for day in sorted(days):
        for device, events in days[day].items():
            before = newest(current[device])
            current[device] = newest(before + events)
            want.add((day, device, "update" if device in known else "insert", tuple(s for _, s in before),
                      tuple(s for _, s in current[device])))
            known.add(device)
    got = M.device_profile_changes(spark, tables_dir).collect()
    assert len(got) == len(want)
    assert {(r.batch_date, r.device_id, r.change, tuple(r.before), tuple(r.after)) for r in got} == want


def test_ingest_latency(spark, tables_dir):
    epoch, minute = dt.datetime(1970, 1, 1), dt.timedelta(minutes=1)
    lags = collections.defaultdict(list)
    for r, route, obj in parsed(tables_dir):
        if obj is not None:
            published, delivered = _utc(r["publish_ts"]), _utc(r["delivery_ts"])
            archived = epoch + ((delivered - epoch) // minute + 1) * minute
            lags[published.replace(minute=0, second=0, microsecond=0)].append((archived - published).total_seconds())
    got = M.ingest_latency_hourly(spark, tables_dir).collect()
    assert len(got) == len(lags)
    for r in got:
        lag = sorted(lags[r.hour])
        n = len(lag)
        assert r.events == n
        want = [lag[-(-n // 2) - 1], lag[-(-19 * n // 20) - 1], lag[-1]]
        assert [r.median_lag_s, r.p95_lag_s, r.max_lag_s] == pytest.approx(want, abs=1e-6)


def test_co_viewed_products(spark, tables_dir):
    per_device = collections.defaultdict(list)
    for r, route, obj in parsed(tables_dir):
        if route == "profile":
            pid = obj.get("product_id")
            pid = int(pid) if isinstance(pid, str) and re.fullmatch(r"[0-9]{1,18}", pid) else None
            per_device[obj["device_id"]].append((brute.time_stamp(obj), r["seq"], pid))
    pairs = collections.Counter()
    for evs in per_device.values():
        evs.sort(key=lambda e: (e[0] is None, -(e[0] or 0), e[1]))
        items = {e[2] for e in evs[:5] if e[2] is not None}
        pairs.update((a, b) for a in items for b in items if a != b)
    partners = collections.defaultdict(list)
    for (a, b), n in pairs.items():
        partners[a].append((-n, b))
    want = {(a, i, b, -n) for a, lst in partners.items() for i, (n, b) in enumerate(sorted(lst)[:5], 1)}
    assert {tuple(x) for x in M.co_viewed_products(spark, tables_dir).collect()} == want


def test_approximate_dashboards_within_bounds(spark, tables_dir):
    exact_days = collections.defaultdict(set)
    views = collections.Counter()
    for r, route, obj in parsed(tables_dir):
        if route == "profile":
            exact_days[_utc(r["publish_ts"]).date()].add(obj["device_id"])
        if obj is not None and obj.get("collection") == "view_product_detail":
            pid = obj.get("product_id")
            if isinstance(pid, str) and re.fullmatch(r"[0-9]{1,18}", pid):
                views[int(pid)] += 1
    for x in M.approx_distinct_devices_daily(spark, tables_dir).collect():
        assert abs(x.devices_estimate - len(exact_days[x.day])) <= 0.05 * len(exact_days[x.day])
    assert {x.day for x in M.approx_distinct_devices_daily(spark, tables_dir).collect()} == set(exact_days)
    n = sum(views.values())
    top = M.approx_top_viewed_products(spark, tables_dir).collect()
    kth = sorted(views.values(), reverse=True)[min(19, len(views) - 1)]
    listed = {x.product_id for x in top}
    for x in top:
        assert abs(x.views - views[x.product_id]) <= 0.001 * n
        assert views[x.product_id] >= kth - 0.002 * n
    assert all(p in listed for p, c in views.items() if c > kth + 0.002 * n)


def test_warehouse_keys_are_consistent(spark, tables_dir):
    header = W.log_header_table(spark, tables_dir).collect()
    assert len({h.id for h in header}) == len(header)
    ids = {(h.device_id, h.ip, h.api_version): h.id for h in header}
    detail = W.log_detail_table(spark, tables_dir).collect()
    rows = {r["oid"]: r for r in brute.load(tables_dir, "event_log")}
    assert len(detail) == len(rows)
    for d in detail:
        r = rows[d.oid]
        api = r["api_version"]
        api = float(api) if api is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", api) else None
        assert d.headerid == ids[(r["device_id"], r["ip"], api)]
        assert d.is_added_to_cart == bool(r["cart_products"])
        assert (d.cart_id is not None) == d.is_added_to_cart
    carts = W.cart_table(spark, tables_dir).collect()
    cart_ids = {d.oid: d.cart_id for d in detail}
    assert all(c.cart_id == cart_ids[c.oid] for c in carts)
    colors = {c.color: c.color_id for c in W.color_table(spark, tables_dir).collect()}
    metals = {m.metal_text: m.metal_id for m in W.metal_table(spark, tables_dir).collect()}
    for a in W.option_alloy_table(spark, tables_dir).collect():
        assert colors[a.color] == a.color_id and metals[a.metal_text] == a.metal_id
    diamonds = {d.diamond_name: d.diamond_id for d in W.diamond_table(spark, tables_dir).collect()}
    for o in W.option_diamond_table(spark, tables_dir).collect():
        assert diamonds[o.diamond_name] == o.diamond_id


def test_relational_model_has_no_orphans(spark, tables_dir, scratch):
    report = W.relational_model_load(spark, tables_dir, f"{scratch}/model").collect()
    assert len(report) == 11
    assert all(r.fk_orphans == 0 and r.pk_violations == 0 for r in report)
    assert W.warehouse_orphan_keys(spark, tables_dir).count() == 0


def test_broken_keys_are_reported(spark, sf01):
    # One made-up child without its parent, and one row stored twice.
    model = warehouse.build_model(spark.read.parquet(f"{sf01}/event_log.parquet"))
    colors = model["color"].limit(3).collect()
    model["color"] = spark.createDataFrame([*colors, colors[0]], model["color"].schema)
    assert [r.rows for r in warehouse.key_violations(model["color"], ("color_id",), "color").collect()] == [2]
    model["option_alloy"] = spark.createDataFrame([(1, colors[0].color_id), (1, -5)], "option_id long, color_id long")
    link = next(fk for fk in warehouse.FOREIGN_KEYS if fk.name == "option_alloy_color")
    assert [(json.loads(r.key), r.rows) for r in warehouse.orphans(model, link).collect()] == [({"color_id": -5}, 1)]


def test_incremental_extract_pages_add_up(spark, tables_dir):
    rows = [r for r in brute.load(tables_dir, "event_log") if r["time_stamp"] is not None
            and (r["time_stamp"], r["oid"]) > H.DEFAULT_CURSOR]
    rows.sort(key=lambda r: (r["time_stamp"], r["oid"]))
    got = sorted(H.incremental_history_extract(spark, tables_dir).collect(), key=lambda x: x.rank)
    assert [x.oid for x in got] == [r["oid"] for r in rows]
    assert [x.rank for x in got] == list(range(1, len(rows) + 1))
    assert all(x.page == 1 + (x.rank - 1) // 100 for x in got)
    for x, r in zip(got, rows):
        doc = json.loads(x.payload)
        assert "oid" not in doc
        assert {k for k, v in r.items() if v is not None and k != "oid"} == set(doc)


def test_incremental_extract_resumes_from_cursor(spark, tables_dir, scratch):
    cursor, out = f"{scratch}/cursor", f"{scratch}/published"
    first = H.run_incremental_extract(spark, tables_dir, cursor, out, initial=H.DEFAULT_CURSOR)
    n = first.count()
    assert n > 0
    again = H.run_incremental_extract(spark, tables_dir, cursor, out, initial=H.DEFAULT_CURSOR)
    assert again.count() == 0


def test_snapshot_export_round_trip(spark, tables_dir, scratch):
    out = f"{scratch}/snap"
    H.export_snapshot(spark, tables_dir, out, "2024-03-28")
    got = H.history_snapshot_export(spark, tables_dir, out)
    rows = brute.load(tables_dir, "event_log")
    assert got.count() == len(rows)
    # The other date's folder stays after a rerun for the snapshot date.
    assert H.read_snapshot(spark, out).where(F.col("snapshot_date") == "2024-03-28").count() == len(rows)


def test_range_validation_finds_made_up_problems(spark):
    # Ranges made up for the test: a gap, an overlap, a reversed row, a bad family and text.
    rows = [(4, "0", "99", "AA"), (4, "101", "200", "AA"), (4, "150", "4294967295", "AA"),
            (6, "0", str(2 ** 128 - 1), "BB"), (6, "10", "5", "BB"), (5, "0", "1", "CC"), (4, "x", "9", "DD")]
    df = spark.createDataFrame(rows, "family int, ip_from string, ip_to string, country_code string")
    got = {(r.family, r.ip_from, r.reason) for r in G.range_problems(df).collect()}
    assert got == {(4, "101", "gap"), (4, "150", "overlap"), (6, "10", "reversed"), (5, "0", "bad_family"),
                   (4, "x", "not_numeric")}


def test_device_links_match_union_find(spark, tables_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in brute.load(tables_dir, "event_log"):
        d = r["device_id"]
        if d is None:
            continue
        ids = []
        if r["user_id_db"]:
            ids.append(("u", r["user_id_db"]))
        e = (r["email_address"] or "").strip().lower()
        if e:
            ids.append(("e", e))
        for i in ids:
            if i in owner:
                parent[find(d)] = find(owner[i])
            else:
                owner[i] = d
            find(d)
    groups = collections.defaultdict(set)
    for d in list(parent):
        groups[find(d)].add(d)
    want = {d: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for d in g}
    got = {x.device_id: (x.group_id, x.size) for x in GR.device_user_links(spark, tables_dir).collect()}
    assert got == want


def test_recommendations_are_the_most_viewed_unseen_products(spark, tables_dir):
    views = collections.defaultdict(list)
    for r in brute.load(tables_dir, "event_log"):
        if (r["collection"] == "view_product_detail" and r["device_id"] is not None
                and re.fullmatch("[0-9]{1,18}", r["product_id"] or "")):
            when = (r["time_stamp"] is not None, r["time_stamp"] or 0, r["oid"])
            views[r["device_id"]].append((when, int(r["product_id"])))
    devices = [d for d, seen in views.items() if len({product for _, product in seen}) >= 2]
    for d in devices:
        views[d].remove(max(views[d]))  # held out
    popular = collections.Counter(product for seen in views.values() for _, product in seen)
    order = sorted(popular, key=lambda product: (-popular[product], product))
    want = set()
    for d in devices:
        seen = {product for _, product in views[d]}
        unseen = [product for product in order if product not in seen]
        want |= {(d, i, product) for i, product in enumerate(unseen[:10], 1)}
    assert {tuple(r) for r in R.product_recommendations(spark, tables_dir).collect()} == want


def test_flatten_stored_profiles(spark, tables_dir):
    want = set()
    for p in brute.load(tables_dir, "device_profiles"):
        for i, a in enumerate(p["activities"], 1):
            obj = brute.strict_object(a["payload"]) if a["payload"] is not None else None
            obj = obj or {}
            c, pid = obj.get("collection"), obj.get("product_id")
            want.add((p["profile_oid"], i, p["device_id"], a["time_stamp"], a["seq"], a["country"],
                      c if isinstance(c, str) else None, pid if isinstance(pid, str) else None))
    assert {tuple(x) for x in S.flatten_stored_profiles(spark, tables_dir).collect()} == want


def test_session_length_quantiles(spark, tables_dir):
    lengths = collections.defaultdict(list)
    for s in A.device_sessions(spark, tables_dir).collect():
        lengths[s.session_start.date()].append((s.session_end - s.session_start).total_seconds())
    got = A.approx_session_length_quantiles(spark, tables_dir).collect()
    assert {r.day: r.sessions for r in got} == {day: len(found) for day, found in lengths.items()}
    for r in got:
        found = sorted(lengths[r.day])
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            near = found[max(0, math.floor((share - 0.02) * len(found)) - 1):math.ceil((share + 0.02) * len(found)) + 1]
            assert near[0] <= value <= near[-1]
