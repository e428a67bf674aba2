"""Renewed stores hold live and newly fetched documents only, and a second renewal asks only for failures."""

import datetime as dt

from ladderlake.functions.keys import match_key
from ladderlake.plans.daily import Services
from ladderlake.plans.renewal import renew_stores
from ladderlake.session import new_folder
from ladderlake.sources.lake import IDENTITY_STORE_SCHEMA, RecordedService
from ladderlake.sources.store import DocumentStore

NOW = dt.datetime(2026, 6, 20)
AGE = dt.timedelta(days=100)


class Watched(RecordedService):
    """A recorded service that remembers what it was asked for."""

    def answer(self, requests):
        self.asked = sorted(tuple(r) for r in requests.select(*self.on).collect())
        return super().answer(requests)


def test_renewed_stores(spark):
    """The documents are made up for the test. One is exactly as old as the lifetime, and so has expired."""
    root, first, second = (new_folder(spark, f"t-renew-{name}") for name in ("old", "first", "second"))
    stored = spark.createDataFrame([("m1", "one", NOW - AGE + dt.timedelta(seconds=1)), ("m2", "two", NOW - AGE)], "id string, payload string, fetched_at timestamp_ntz")
    DocumentStore(f"{root}/matches").add(stored.withColumn("key", match_key("id")))
    people = [(None, "name", "ann", "ann's", NOW), (None, "id", "2", "bob's", NOW), (None, "name", "cid", "old", NOW - AGE)]
    spark.createDataFrame(people, IDENTITY_STORE_SCHEMA).write.parquet(f"{root}/identities")
    matches = spark.createDataFrame([("m1",), ("m2",), ("m3",), ("m3",)], "match_id string")
    players = spark.createDataFrame([("ann", "1"), ("bob", "2"), ("cid", "3"), ("dan", "4")], "summonerName string, summonerId string")
    documents = Watched(spark.createDataFrame([("m2", 200, "two again"), ("m3", 500, "error")], "match_id string, status long, payload string"), ["match_id"])
    lookups = RecordedService(spark.createDataFrame([("id", "3", 200, "cid's")], "lookup_by string, lookup_value string, status long, payload string"), ["lookup_by", "lookup_value"])

    got = renew_stores(matches, players, Services(lookups, None, documents), root, first, NOW)
    assert {(r.kind, r.name, r.id): (r.source, r.payload) for r in got.collect()} == {
        ("match", None, "m1"): ("stored", "one"),
        ("match", None, "m2"): ("fetched", "two again"),
        ("match", None, "m3"): ("failed", None),
        ("player", "ann", "1"): ("stored", "ann's"),
        ("player", "bob", "2"): ("stored", "bob's"),
        ("player", "cid", "3"): ("fetched", "cid's"),
        ("player", "dan", "4"): ("failed", None),
    }
    assert documents.asked == [("m2",), ("m3",)]
    assert sorted(r.payload for r in DocumentStore(f"{first}/matches").documents(spark).collect()) == ["one", "two again"]
    assert sorted(r.payload for r in spark.read.parquet(f"{first}/identities").collect()) == ["ann's", "bob's", "cid's"]

    again = renew_stores(matches, players, Services(lookups, None, documents), first, second, NOW)
    assert documents.asked == [("m3",)]
    assert {r.id for r in again.collect() if r.source == "failed"} == {"m3", "4"} and again.where("source = 'fetched'").count() == 0


def test_looking_for_live_keys_reads_no_payload(spark):
    store = DocumentStore(new_folder(spark, "t-keys"))
    rows = [("a", "one", NOW), ("a", "two", NOW), ("old", "x", NOW - 101 * dt.timedelta(days=1)), (None, "y", NOW)]
    store.add(spark.createDataFrame(rows, "key string, payload string, fetched_at timestamp_ntz"))
    found = store.live_keys(spark.createDataFrame([("a",), ("old",), ("b",), (None,)], "key string"), NOW)
    assert [r.key for r in found.collect()] == ["a"]
    assert "payload" not in found._jdf.queryExecution().executedPlan().toString()
    copy = DocumentStore(new_folder(spark, "t-copy"))
    copy.add_unexpired(spark, store, NOW)
    assert sorted(r.payload for r in copy.documents(spark).collect()) == ["one", "two", "y"]
