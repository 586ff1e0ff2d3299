"""Erasure of customers' events, and replacement of a table's files."""

import brute
from pyspark.sql import functions as F

from lapidary.plans import erasure
from lapidary.sources.file_store import FileStore


def _plain(address):
    return address.strip().lower() if isinstance(address, str) else ""


def _expected(tables_dir, customers):
    """(store, record_id) -> removed, by reading every event one by one."""
    found = [("history", r["oid"], r["user_id_db"], r["email_address"]) for r in brute.load(tables_dir, "event_log")]
    for r in brute.load(tables_dir, "device_profiles"):
        for activity in r["activities"]:
            event = brute.parse((activity["payload"] or "").encode())[1]
            if event is not None:
                found.append(("profiles", r["profile_oid"], event.get("user_id_db"), event.get("email_address")))
    for r in brute.distinct_messages(tables_dir):
        event = brute.parse(r["data"])[1]
        if event is not None:
            found.append(("archive", r["message_id"], event.get("user_id_db"), event.get("email_address")))
    addresses = {_plain(mail) for _, _, user, mail in found if user in customers} - {""}
    removed = {}
    for store, record, user, mail in found:
        if (isinstance(user, str) and user in customers) or _plain(mail) in addresses:
            removed[store, record] = removed.get((store, record), 0) + 1
    return removed, len(found)


def test_erasure_removes_exactly_the_customers_events(spark, odd, scratch):
    stores = erasure.load_stores(spark, odd, scratch)
    want, events = _expected(odd, erasure.CUSTOMERS)
    rows = stores.erase(erasure.CUSTOMERS).collect()
    assert {(r.store, r.record_id): r.removed for r in rows} == want and len(rows) == len(want)
    left = (stores.history.read().count() + stores.archive.read().count()
            + stores.profiles.read().select(F.explode("activities")).count())
    assert left == events - sum(want.values())
    assert stores.profiles.read().where("size(activities) = 0").count() == 0
    assert stores.erase(erasure.CUSTOMERS).count() == 0
    assert stores.history.retired().select("run").distinct().count() == 1


def _made_up_stores(spark, scratch):
    """Made-up events: customer 7's address stands in the history only; two of the others use it elsewhere."""
    stores = erasure.CustomerStores(
        spark, scratch, spark.createDataFrame([], "oid string, user_id_db string, email_address string").schema,
        spark.createDataFrame([], "profile_oid string, device_id string, activities array<struct<seq:bigint,payload:string>>").schema)
    stores.history.add(spark.createDataFrame(
        [("a", "7", " Ann@x.example"), ("b", "8", None), ("c", None, ""), ("d", "70", "bo@x.example")], stores.history.schema).repartition(4, "oid"))
    mail, other = '{"email_address":"ANN@x.example\\t"}', '{"user_id_db":7}'
    stores.profiles.add(spark.createDataFrame(
        [("p", "d1", [(1, mail), (2, other), (3, None)]), ("q", "d2", [(1, mail)]), ("r", None, [])], stores.profiles.schema))
    stores.archive.add(spark.createDataFrame([("m", 1, mail), ("n", 2, other)], "message_id string, seq long, payload string")
                       .withColumn("day", F.lit("2024-03-01").cast("date")))
    return stores


def test_erasure_goes_on_after_a_stop_between_two_stores(spark, scratch, monkeypatch):
    stores = _made_up_stores(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure.E, "erase_activities", stop)
        try:
            stores.erase(["7"])
        except RuntimeError:
            pass
    assert {r.oid for r in stores.history.read().collect()} == {"b", "c", "d"}
    rest = {(r.store, r.record_id, r.removed) for r in stores.erase(["7"]).collect()}
    assert rest == {("profiles", "p", 1), ("profiles", "q", 1), ("archive", "m", 1)}
    assert {(r.profile_oid, len(r.activities)) for r in stores.profiles.read().collect()} == {("p", 2), ("r", 0)}
    assert [(r.message_id, str(r.day)) for r in stores.archive.read().collect()] == [("n", "2024-03-01")]


def test_only_files_with_a_customers_events_are_replaced(spark, scratch):
    stores = _made_up_stores(spark, scratch)
    before = {r._file: r.oid for r in stores.history.read().collect()}
    stores.erase(["70"])
    after = {r._file for r in stores.history.read().collect()}
    assert {file for file, oid in before.items() if oid not in ("d",)} & after and len(before) > 1
    assert [r.file for r in stores.history.retired().collect()] == [f for f in before if f not in after]


def test_unfinished_replacements_do_not_count(spark, scratch):
    store = FileStore(spark, f"{scratch}/t", "id long")
    assert store.read().count() == 0
    store.add(spark.range(4))
    store._write(spark.range(9), f"{store.path}/_rewrites/run=stopped", "error")
    assert store.read().count() == 4
    store.replace([r[0] for r in store.read().select("_file").distinct().collect()], spark.range(2))
    store.add(spark.range(10, 11))
    assert sorted(r.id for r in store.read().collect()) == [0, 1, 10]
