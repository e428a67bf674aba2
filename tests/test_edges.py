"""Edge cases of paging, lookups, expiry, document checks and the read-through store."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ladderlake import operators as ops
from ladderlake.functions.json import is_json_object, is_well_formed, string_array
from ladderlake.plans import ingest
from ladderlake.session import new_folder
from ladderlake.sources import lake
from ladderlake.sources.store import DocumentStore

PAGE_SCHEMA = (
    "page_id BIGINT, puuid STRING, match_type STRING, start_time BIGINT, end_time BIGINT, start BIGINT, "
    "count BIGINT, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"
)
DOC_SCHEMA = "doc_id BIGINT, match_id STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"
T = dt.datetime(2026, 3, 1)


def _pages(spark, puuid, n_ids, page=100, fail_at=None):
    ids = [f"{puuid}_{i}" for i in range(n_ids)]
    rows, start, pid = [], 0, hash(puuid) % 1000 * 100
    while True:
        chunk = ids[start:start + page]
        status = 500 if fail_at is not None and start // page == fail_at else 200
        rows.append((pid, puuid, "ranked", 0, 86400, start, page, status, T, json.dumps(chunk)))
        pid += 1
        if len(chunk) < page:
            break
        start += page
    return rows


def test_paging_stops_on_short_page(spark):
    rows = _pages(spark, "p0", 0) + _pages(spark, "p99", 99) + _pages(spark, "p100", 100) + _pages(spark, "p250", 250)
    hist = ops.assemble_histories(spark.createDataFrame(rows, PAGE_SCHEMA))
    got = {r.puuid: (r.complete, r.pages, len(r.match_ids)) for r in hist.collect()}
    assert got == {"p0": (True, 1, 0), "p99": (True, 1, 99), "p100": (True, 2, 100), "p250": (True, 3, 250)}


def test_failed_later_page_rejects_the_request(spark):
    rows = _pages(spark, "px", 250, fail_at=1)
    hist = ops.assemble_histories(spark.createDataFrame(rows, PAGE_SCHEMA)).first()
    assert (hist.complete, hist.pages, hist.match_ids) == (False, None, None)


def test_retried_page_uses_newest_success(spark):
    rows = _pages(spark, "pr", 150)
    retry = list(rows[1])
    retry[0], retry[7], retry[8] = 99999, 429, T + dt.timedelta(minutes=1)
    hist = ops.assemble_histories(spark.createDataFrame(rows + [tuple(retry)], PAGE_SCHEMA)).first()
    assert hist.complete and len(hist.match_ids) == 150


def test_shared_ids_fetched_once(spark):
    a = _pages(spark, "pa", 3)
    b = [(r[0] + 50, "pb", *r[2:9], json.dumps(["pa_0", "pa_1"])) for r in _pages(spark, "pb", 2)]
    ids = ops.distinct_ids(ops.complete_histories(spark.createDataFrame(a + b, PAGE_SCHEMA)))
    assert sorted(r.match_id for r in ids.collect()) == ["pa_0", "pa_1", "pa_2"]


IDENTITY_SCHEMA = "lookup_id BIGINT, lookup_by STRING, lookup_value STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"
ENTRY_SCHEMA = "fetch_id BIGINT, league STRING, queue STRING, fetched_at TIMESTAMP_NTZ, summonerId STRING, summonerName STRING, leaguePoints BIGINT, wins BIGINT, losses BIGINT"


def _identity(i, by, value, puuid, level, status=200, when=T):
    """A made-up identity lookup response for the tests."""
    body = json.dumps({"id": "x", "puuid": puuid, "name": value, "summonerLevel": level}) if status == 200 else "{}"
    return (i, by, value, status, when, body)


def test_name_hit_wins_even_with_another_id(spark):
    entries = spark.createDataFrame(
        [(1, "L", "Q", T, "id-a", "Ann", 1, 1, 1), (1, "L", "Q", T, "id-b", "Bob", 1, 1, 1),
         (1, "L", "Q", T, "id-c", "Cid", 1, 1, 1)],
        ENTRY_SCHEMA,
    )
    ids = spark.createDataFrame(
        [_identity(1, "name", "Ann", "P-ann", 10), _identity(2, "id", "id-a", "P-other", 99),
         _identity(3, "name", "Bob", None, None, status=404), _identity(4, "id", "id-b", "P-bob", 20),
         _identity(5, "name", "Cid", None, None, status=404)],
        IDENTITY_SCHEMA,
    )
    got = {r.summonerName: (r.summonerPuuid, r.summonerLevel) for r in ingest.enrich_identity(entries, ids).collect()}
    assert got == {"Ann": ("P-ann", 10), "Bob": ("P-bob", 20)}


def test_as_of_lookup_sees_only_earlier_identities(spark):
    entries = spark.createDataFrame([(1, "L", "Q", T, "id-a", "Ann", 1, 1, 1)], ENTRY_SCHEMA)
    ids = spark.createDataFrame(
        [_identity(1, "name", "Ann", "P-old", 10, when=T - dt.timedelta(days=1)),
         _identity(2, "name", "Ann", "P-new", 11, when=T + dt.timedelta(days=1))],
        IDENTITY_SCHEMA,
    )
    got = ingest.enrich_identity_as_of_fetch(entries, ids).collect()
    assert [(r.summonerPuuid, r.summonerLevel) for r in got] == [("P-old", 10)]


def test_expiry_boundary(spark):
    as_of, life = dt.datetime(2026, 6, 15), dt.timedelta(days=100)
    edge = as_of - life
    docs = spark.createDataFrame(
        [(1, "m", 200, edge, "{}"), (2, "m", 200, edge + dt.timedelta(microseconds=1), "{}")], DOC_SCHEMA
    )
    assert [r.doc_id for r in ops.unexpired(docs, as_of, life).collect()] == [2]


def _participant(**drop):
    p = {
        "puuid": "P", "summonerId": "S", "summonerName": "N", "championName": "C", "teamPosition": "TOP",
        "kills": 1, "deaths": 2, "assists": 3, "totalDamageDealtToChampions": 4, "totalDamageTaken": 5,
        "goldEarned": 6, "totalMinionsKilled": 7, "neutralMinionsKilled": 8, "visionScore": 9, "win": True,
        "gameEndedInSurrender": False,
        "challenges": {"kda": 1.0, "damagePerMinute": 2.0, "goldPerMinute": 3.0, "visionScorePerMinute": 4.0},
    }
    for k in drop:
        p.pop(k)
    return p


def _match(mid, participants):
    return json.dumps({"metadata": {"matchId": mid}, "info": {"gameCreation": 1000, "gameStartTimestamp": 2000,
                                                              "gameDuration": 600, "participants": participants}})


def test_rejects_and_empty_participants(spark):
    # Made-up responses for the test; "cut" is a deliberately truncated body.
    docs = spark.createDataFrame(
        [
            (1, "ok", 200, T, _match("ok", [_participant()])),
            (2, "gone", 404, T, '{"status": {"status_code": 404}}'),
            (3, "cut", 200, T, _match("cut", [_participant()])[:40]),
            (4, "nochal", 200, T, _match("nochal", [_participant(challenges=True)])),
            (5, "empty", 200, T, _match("empty", [])),
        ],
        DOC_SCHEMA,
    )
    reasons = {r.match_id: r.reason for r in ingest.match_rejects(docs).collect()}
    assert reasons == {"gone": "status", "cut": "malformed", "nochal": "missing_field"}
    rows = ingest.participant_rows(docs, T).collect()
    assert [(r.match_id, r.cs, r.duration_min, r.lane) for r in rows] == [("ok", 15, 10.0, "TOP")]


def test_wrongly_typed_field_reads_as_null(spark):
    p = _participant()
    p["kills"] = "1"
    docs = spark.createDataFrame([(1, "typed", 200, T, _match("typed", [p]))], DOC_SCHEMA)
    assert [r.reason for r in ingest.match_rejects(docs).collect()] == ["missing_field"]


def test_strict_load_fails_on_rejects(spark):
    pages = spark.createDataFrame(
        [(1, "P", "ranked", 0, 86400, 0, 100, 200, T, json.dumps(["ok", "gone"]))], PAGE_SCHEMA
    )
    docs = spark.createDataFrame(
        [(1, "ok", 200, T, _match("ok", [_participant()])), (2, "gone", 404, T, "{}")], DOC_SCHEMA
    )
    root = new_folder(spark, "strict-test")
    with pytest.raises(ingest.RejectedDocuments):
        ingest.run_match_load(pages, docs, T, f"{root}/raw", f"{root}/hist", f"{root}/rej", strict=True)
    result = ingest.run_match_load(pages, docs, T, f"{root}/raw2", f"{root}/hist2", f"{root}/rej2")
    assert [r.match_id for r in result.rows.collect()] == ["ok"]
    assert [r.reason for r in result.rejects.collect()] == ["status"]


class _CountingFetch:
    """Stand-in match API for tests: fails ids ending in '!' the first time it is asked."""

    def __init__(self, calls_dir):
        self.calls_dir = calls_dir

    def __call__(self, kind, params):
        import os
        import uuid

        mid = params["match_id"]
        seen = os.path.join(self.calls_dir, mid.replace("!", "_bang"))
        first = not os.path.exists(seen)
        with open(os.path.join(self.calls_dir, f"call-{uuid.uuid4().hex}"), "w") as fh:
            fh.write(mid)
        open(seen, "a").close()
        if mid.endswith("!") and first:
            return 503, '{"status": "busy"}'
        return 200, json.dumps({"metadata": {"matchId": mid}})


def test_read_through_fetches_only_missing_and_retries_failures(spark, tmp_path):
    import os

    store = DocumentStore(new_folder(spark, "store-test"))
    store.add(spark.createDataFrame([("matches/a.json", '{"stored": true}', T)], "key STRING, payload STRING, fetched_at TIMESTAMP_NTZ"))
    wanted = spark.createDataFrame([("a",), ("b",), ("c!",)], "match_id STRING")
    service = lake.FetchService(_CountingFetch(str(tmp_path)), "match", parallelism=2)
    from ladderlake.functions import match_key

    first = {r.match_id: (r.source, r.status) for r in lake.read_through(spark, wanted, match_key("match_id"), store, service, T).collect()}
    assert first == {"a": ("stored", 200), "b": ("fetched", 200), "c!": ("failed", 503)}
    calls_after_first = len([f for f in os.listdir(tmp_path) if f.startswith("call-")])
    assert calls_after_first == 2
    second = {r.match_id: r.source for r in lake.read_through(spark, wanted, match_key("match_id"), store, service, T).collect()}
    assert second == {"a": "stored", "b": "stored", "c!": "fetched"}
    assert len([f for f in os.listdir(tmp_path) if f.startswith("call-")]) == calls_after_first + 1
    keys = sorted(r.key for r in store.documents(spark).collect())
    assert keys == ["matches/a.json", "matches/b.json", "matches/c!.json"]


def test_string_array_rejects_other_shapes(spark):
    df = spark.createDataFrame([('["a","b"]',), ("[]",), ('[1,"a"]',), ('{"a":1}',), ("[",), ('["a",null]',)], "p STRING")
    got = [r.a for r in df.select(string_array("p").alias("a")).collect()]
    assert got == [["a", "b"], [], None, None, None, None]


def test_history_requests_window(spark):
    roster = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "summonerPuuid STRING")
    end = dt.datetime(2026, 3, 31, 0, 10)
    got = sorted(tuple(r) for r in ingest.history_requests(roster, end=end).collect())
    assert got == [("P1", "ranked", 1774829400, 1774915800, 100), ("P2", "ranked", 1774829400, 1774915800, 100)]
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    alone = ingest.history_requests(roster, start=dt.datetime(2026, 3, 30, 0, 10)).first()
    assert alone.start_time == 1774829400 and alone.end_time >= int(before)  # up to the run, however long


def test_json_must_be_one_whole_value(spark):
    texts = {'{"a":1}': True, "[]": True, '"x"': True, '{"a":1,"a":2}': True, '{"a":1} x': False, "1] 2": False, "1} 2": False, "1,2": False, "": False, '{"a":': False}
    df = spark.createDataFrame([(t,) for t in texts], "p STRING")
    assert {r.p: r.ok for r in df.select("p", is_well_formed("p").alias("ok")).collect()} == texts
    assert df.where("p like '{%'").where(is_json_object("p")).count() == 2
    tail = spark.createDataFrame([('["a"] x',)], "p STRING")
    assert tail.select(string_array("p")).first()[0] is None
