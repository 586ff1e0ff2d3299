"""Incremental loads of the relational model."""

from __future__ import annotations

import re

import brute
import pytest

from lapidary.operators import warehouse as W
from lapidary.operators.model_store import ModelStore
from lapidary.plans import warehouse


def dimension_values(events):
    """(dimension, value) pairs that events mention, from plain Python values."""
    found = set()

    def number(kind, value):
        if isinstance(value, str) and re.fullmatch("[0-9]{1,18}", value, re.ASCII):
            found.add((kind, str(int(value))))

    for event in events:
        number("product", event.get("product_id"))
        number("product", event.get("recommendation_product_id"))
        carted = event.get("cart_products")
        for product in carted if isinstance(carted, list) else ():
            if isinstance(product, dict) and type(product.get("product_id")) is int:
                found.add(("product", str(product["product_id"])))
        options = event.get("option")
        options = [options] if isinstance(options, dict) else options if isinstance(options, list) else []
        for option in filter(lambda o: isinstance(o, dict), options):
            number("option", option.get("option_id"))
            label, value = option.get("option_label"), option.get("value_label")
            if not isinstance(label, str) or not isinstance(value, str) or not value:
                continue
            parts = value.split("-")
            pairs = [("diamond", value)] if label != "alloy" else [("color", parts[0]), ("metal", "".join(parts[1:2]))]
            found.update(pair for pair in pairs if pair[1])
    return found


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_load_adds_what_is_new(spark, request, name, scratch):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in warehouse.warehouse_incremental_load(spark, folder, f"{scratch}/model").collect()]
    parsed = [event for r in brute.distinct_messages(folder) if (event := brute.parse(r["data"])[1]) is not None]
    history = brute.load(folder, "event_log")
    assert len(rows) == len(set(rows)) and set(rows) == dimension_values(parsed) - dimension_values(history)

    store = ModelStore(spark, f"{scratch}/model")
    tables = store.tables()
    assert store.loads() == [0, 1] and tables["log_detail"].count() == len(history) + len(parsed)
    assert W.all_orphans(tables).collect() == [] and W.all_key_violations(tables).collect() == []
    assert warehouse.warehouse_incremental_load(spark, folder, f"{scratch}/model").collect() == []
    assert store.loads() == [0, 1] and store.read("log_detail").count() == len(history) + len(parsed)


def test_unfinished_load_is_not_read_and_is_done_again(spark, odd, scratch, monkeypatch):
    from lapidary.sources import tables
    events = tables.read_event_log(spark, odd)
    store = ModelStore(spark, f"{scratch}/model")
    few = events.where("time_stamp % 2 = 0")
    store.add(few)
    before = {name: table.count() for name, table in store.tables().items()}
    build = W.build_model

    def broken(rows):
        model = build(rows)
        model["cart"] = model["cart"].selectExpr("*", "raise_error('made-up failure')")
        return model

    monkeypatch.setattr(W, "build_model", broken)
    with pytest.raises(Exception, match="made-up failure"):
        store.add(events)
    monkeypatch.setattr(W, "build_model", build)
    assert {name: table.count() for name, table in store.tables().items()} == before
    assert store.add(events) == 1 and store.read("log_detail").count() == events.count()
    assert W.all_key_violations(store.tables()).collect() == []


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_headers_keep_their_numbers(spark, request, name, scratch):
    folder = request.getfixturevalue(name)

    def headers(events):
        found = set()
        for event in events:
            device, ip, version = (v if isinstance(v := event.get(k), str) else None for k in ("device_id", "ip", "api_version"))
            number = float(version) if version and re.fullmatch(r"[0-9]+(\.[0-9]+)?", version, re.ASCII) else None
            found.add((device, ip, number))
        return found

    history = headers(brute.load(folder, "event_log"))
    streamed = headers(event for r in brute.distinct_messages(folder) if (event := brute.parse(r["data"])[1]) is not None)
    rows = warehouse.warehouse_key_dictionary(spark, folder, f"{scratch}/keys").collect()
    assert {(r.device_id, r.ip, r.api_version): r.loaded for r in rows} == (
        dict.fromkeys(streamed, "stream") | dict.fromkeys(history, "history"))
    assert len(rows) == len({r.id for r in rows}) == len(history | streamed) and all(r.id is not None for r in rows)
    assert sorted(map(repr, warehouse.warehouse_key_dictionary(spark, folder, f"{scratch}/keys").collect())) == sorted(map(repr, rows))


def test_carts_stay_apart_when_hashes_collide(spark, odd, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from lapidary.sources import tables
    monkeypatch.setattr(W, "cart_key", lambda oid: F.lit(1).cast("long"))
    monkeypatch.setattr(W, "header_key", lambda *columns: F.lit(1).cast("long"))
    events = tables.read_event_log(spark, odd)
    store = ModelStore(spark, f"{scratch}/model")
    store.add(events.where("time_stamp % 2 = 0"))
    store.add(events)
    carts = store.read("cart")
    assert carts.select("cart_id").distinct().count() == carts.select("oid").distinct().count() > 1
    assert W.all_orphans(store.tables()).collect() == [] and W.all_key_violations(store.tables()).collect() == []
