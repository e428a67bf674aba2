"""Expiring stores, paged histories and the whole ingestion. All answers and documents are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ladderlake.functions.json import is_well_formed
from ladderlake.plans import daily, ingest
from ladderlake.session import new_folder
from ladderlake.sources.histories import BAD_BODY, HistoryService, RecordedGames, history_read_through, read_pages
from ladderlake.sources.lake import RecordedService, identity_read_through, read_json_folder
from ladderlake.sources.store import DocumentStore
from ladderlake.sources.tables import read_match_table, read_roster_table, stored_rows

NOW = dt.datetime(2026, 6, 20)
DAY = dt.timedelta(days=1)
DOCUMENT = "key string, payload string, fetched_at timestamp_ntz"
REQUEST = "puuid string, match_type string, start_time long, end_time long"


def test_documents_expire_and_lookups_read_little(spark):
    store = DocumentStore(new_folder(spark, "t-expiry"))
    ages = {"exactly": 100 * DAY, "just": 100 * DAY - dt.timedelta(microseconds=1), "old": 300 * DAY, "new": DAY}
    store.add(spark.createDataFrame([(key, "x", NOW - age) for key, age in ages.items()] + [("new", "older", NOW - 2 * DAY)], DOCUMENT))
    wanted = spark.createDataFrame([(key,) for key in ages] + [("none",), ("new",)], "key string")
    assert {(r.key, r.payload) for r in store.live(wanted, NOW).collect()} == {("just", "x"), ("new", "x")}
    plan = store.live(wanted.where("key = 'new'"), NOW)._jdf.queryExecution().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line][0].split("PartitionFilters")[1]
    assert "fetch_day" in filters and "part" in filters
    assert store.documents(spark).count() == 5


def test_pages_are_read_until_a_short_one():
    ids = [f"m{i}" for i in range(250)]

    def ask(start, count):
        asked.append(start)
        return 200, json.dumps(ids[start : start + count])

    asked = []
    assert read_pages(ask) == (200, json.dumps(ids, separators=(",", ":"))) and asked == [0, 100, 200]
    ids, asked = ids[:200], []
    assert json.loads(read_pages(ask)[1]) == ids and asked == [0, 100, 200]
    assert read_pages(lambda start, count: (200, json.dumps(ids[:100])) if start == 0 else (500, "busy")) == (500, None)
    for body in (None, "[", '{"a": 1}', "[1]"):
        assert read_pages(lambda start, count: (200, body)) == (BAD_BODY, None)


class FakeHistories:
    """Notes each page asked for in a file; player 'weak' fails on its second page until the file 'well' exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, kind, params):
        start = params["start"]
        with open(os.path.join(self.folder, f"{params['puuid']}-{start}"), "a") as f:
            f.write("x")
        if params["puuid"] == "weak" and start and not os.path.exists(os.path.join(self.folder, "well")):
            return 500, None
        games = {"none": 0}.get(params["puuid"], 3)
        return 200, json.dumps([f"{params['puuid']}{i}" for i in range(games)][start : start + params["count"]])


def test_only_missing_histories_are_asked_for(spark, tmp_path):
    store = DocumentStore(new_folder(spark, "t-histories"))
    service = HistoryService(FakeHistories(str(tmp_path)), parallelism=2, page_size=2)
    wanted = spark.createDataFrame([(p, "ranked", 0, 9) for p in ("a", "none", "weak", "weak")], REQUEST)

    def read(as_of):
        return {r.puuid: (r.source, r.match_ids) for r in history_read_through(spark, wanted, store, service, as_of).collect()}

    def asked():
        return {name: os.path.getsize(tmp_path / name) for name in os.listdir(tmp_path) if name != "well"}

    assert read(NOW) == {"a": ("fetched", ["a0", "a1", "a2"]), "none": ("fetched", []), "weak": ("failed", None)}
    first = {"a-0": 1, "a-2": 1, "none-0": 1, "weak-0": 1, "weak-2": 1}
    assert asked() == first
    (tmp_path / "well").touch()
    assert read(NOW) == {"a": ("stored", ["a0", "a1", "a2"]), "none": ("stored", []), "weak": ("fetched", ["weak0", "weak1", "weak2"])}
    assert asked() == first | {"weak-0": 2, "weak-2": 2}
    assert {source for source, _ in read(NOW + 100 * DAY).values()} == {"fetched"}


def match_document(match_id, start, players):
    participant = {
        "summonerId": "s", "summonerName": "n", "championName": "c", "kills": 1, "deaths": 1, "assists": 1, "teamPosition": "TOP",
        "totalDamageDealtToChampions": 1, "totalDamageTaken": 1, "goldEarned": 1, "win": True, "totalMinionsKilled": 1,
        "neutralMinionsKilled": 1, "visionScore": 1, "gameEndedInSurrender": False,
        "challenges": {"kda": 1.0, "damagePerMinute": 1.0, "goldPerMinute": 1.0, "visionScorePerMinute": 1.0},
    }
    millis = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    info = {"gameCreation": millis, "gameStartTimestamp": millis, "gameDuration": 600, "participants": [participant | {"puuid": p} for p in players]}
    return json.dumps({"metadata": {"matchId": match_id}, "info": info})


@pytest.fixture(scope="module")
def world(spark):
    """Three ladder players, of whom one has no identity and one a history that fails; four listed matches, two of them unusable."""
    entries = [{"summonerId": f"id-{p}", "summonerName": p, "leaguePoints": 9, "wins": 1, "losses": 1} for p in ("ann", "bob", "cid")]
    ladder = [(1, "L", "Q", 200, NOW - DAY, json.dumps({"entries": entries}))]
    found = [("name", "ann", "ann"), ("id", "id-bob", "bob")]
    identities = [(by, value, 200, json.dumps({"puuid": puuid, "name": puuid, "summonerLevel": 3})) for by, value, puuid in found]
    at = int((NOW - DAY).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    games = [("ann", "ranked", m, at + i * 1000, 200) for i, m in enumerate(("m1", "m2", "gone", "cut"))]
    games += [("ann", "ranked", "early", at - 1, 200), ("ann", "ranked", "late", at + 86_400_000, 200), ("ann", "normal", "other", at, 200)]
    games += [("bob", "ranked", "m1", at, 200), ("bob", "ranked", "only-bob", at, 500)]
    matches = [(m, 200, match_document(m, NOW - DAY, ["ann", "bob", "eve"])) for m in ("m1", "m2", "early", "late", "other", "only-bob")]
    matches += [("gone", 404, None), ("cut", 200, '{"metadata": ')]
    services = daily.Services(
        RecordedService(spark.createDataFrame(identities, "lookup_by string, lookup_value string, status long, payload string"), ["lookup_by", "lookup_value"]),
        RecordedGames(spark.createDataFrame(games, "puuid string, match_type string, match_id string, game_start long, status long")),
        RecordedService(spark.createDataFrame(matches, "match_id string, status long, payload string"), ["match_id"]),
    )
    return spark.createDataFrame(ladder, "fetch_id long, league string, queue string, status long, fetched_at timestamp_ntz, payload string"), services


def tables(spark, root):
    return {
        "players": Counter(map(str, read_roster_table(spark, f"{root}/raw_players").collect())),
        "matches": Counter(map(str, read_match_table(spark, f"{root}/raw_matches").collect())),
        "rejects": Counter(map(str, stored_rows(spark, f"{root}/match_rejects", ingest.REJECTS_TABLE_SCHEMA).collect())),
        "histories": Counter(map(str, DocumentStore(f"{root}/histories").documents(spark).collect())),
        "documents": Counter(map(str, DocumentStore(f"{root}/matches").documents(spark).collect())),
    }


def test_whole_ingestion_and_its_restart(spark, world, monkeypatch):
    ladder, services = world
    root = new_folder(spark, "t-ingestion")
    got = daily.ingest_period(ladder, services, root, "L", "Q", NOW)
    assert sorted(r.summonerPuuid for r in got.roster.collect()) == ["ann", "bob"]
    assert sorted((r.match_id, r.summoner_puuid) for r in got.rows.collect()) == [(m, p) for m in ("m1", "m2") for p in ("ann", "bob", "eve")]
    assert [(r.puuid, r.status) for r in got.failed_histories.collect()] == [("bob", 500)]
    assert {(r.match_id, r.reason) for r in got.unresolved.collect()} == {("gone", "status"), ("cut", "malformed")}
    once = tables(spark, root)
    daily.ingest_period(ladder, services, root, "L", "Q", NOW)
    assert tables(spark, root) == once

    # Stopped after a write and started again, the job ends with the same tables.
    for module, name in [(daily, "append_snapshot_once"), (daily, "read_through"), (ingest, "write_rejects")]:
        root = new_folder(spark, "t-stopped")

        def stop_after(*args, _step=getattr(module, name), **options):
            _step(*args, **options)
            raise KeyboardInterrupt

        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(module, name, stop_after)
            daily.ingest_period(ladder, services, root, "L", "Q", NOW)
        daily.ingest_period(ladder, services, root, "L", "Q", NOW)
        assert tables(spark, root) == once, name


def test_strict_ingestion_fails_on_rejects(spark, world):
    with pytest.raises(ingest.RejectedDocuments):
        daily.ingest_period(*world, new_folder(spark, "t-strict"), "L", "Q", NOW, strict=True)


def test_participant_rows_write_rejects_or_fail(spark):
    docs = [(1, "a", 200, NOW, match_document("a", NOW, ["p"])), (2, "a", 200, NOW + DAY, "{'metadata': 1}"), (3, "b", 500, NOW, None)]
    docs = spark.createDataFrame(docs, "doc_id long, match_id string, status long, fetched_at timestamp_ntz, payload string")
    path = new_folder(spark, "t-rejects")
    assert [r.match_id for r in ingest.load_participants(docs, NOW, path).collect()] == ["a"]
    rejects = spark.read.schema(ingest.REJECTS_TABLE_SCHEMA).parquet(path)
    assert {tuple(r)[:5] for r in rejects.collect()} == {(2, "a", 200, "malformed", "{'metadata': 1}"), (3, "b", 500, "status", None)}
    with pytest.raises(ingest.RejectedDocuments):
        ingest.load_participants(docs, NOW, new_folder(spark, "t-rejects"), strict=True)


def test_identities_expire(spark):
    pairs = spark.createDataFrame([("ann", "1")], "summonerName string, summonerId string")
    answers = spark.createDataFrame([("name", "ann", 200, "{}")], "lookup_by string, lookup_value string, status long, payload string")
    path = new_folder(spark, "t-identities")

    def source(as_of):
        return identity_read_through(spark, pairs, path, RecordedService(answers, ["lookup_by", "lookup_value"]), as_of).first().source

    assert [source(NOW), source(NOW + 99 * DAY), source(NOW + 100 * DAY)] == ["fetched", "stored", "fetched"]


def test_lenient_json_is_malformed(spark):
    texts = {'{"a":"b"}': True, "{'a':1}": False, '{"a":"x\ny"}': False, '{"a":{"b":"x\ty"}}': False, '{"a":NaN}': False, "null": True, "[1]": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", is_well_formed(F.col("t")).alias("ok")).collect()} == texts


def test_folder_of_json_files(spark, tmp_path):
    texts = {"a/one.json": '{"x":\n 1}', "Two+ü %41.json": "{}\n", "two.json": "not json"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert {r.name: r.payload for r in read_json_folder(spark, str(tmp_path)).collect()} == texts


def test_rows_with_wanted_ids(spark):
    """As a semi join, whether more or fewer of the ids are wanted than not."""
    from ladderlake.sources.lake import with_ids

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("A", 4), ("c", 5)], "id string, n int")
    for wanted in (["a"], ["a", "b", "c", "x"], [], [None, "a", "a"]):
        ids = spark.createDataFrame([(i,) for i in wanted], "id string")
        assert sorted(r.n for r in with_ids(rows, ids, "id").collect()) == sorted(r.n for r in rows.join(ids, "id", "left_semi").collect())


def test_newest_documents_are_found_without_moving_documents(spark):
    from ladderlake.plans import ingest

    body = lambda player: match_document("m", NOW - DAY, [player])
    docs = [(1, "m", 200, NOW - DAY, body("older")), (3, "m", 200, NOW, body("later id")), (2, "m", 200, NOW, body("newest"))]
    docs += [(4, "m", 200, NOW + DAY, "{"), (5, "n", 200, NOW, body("single")), (5, "n", 200, NOW, body("single"))]
    docs = spark.createDataFrame(docs, "doc_id long, match_id string, status long, fetched_at timestamp_ntz, payload string")
    rows = ingest.typed_rows(ingest.judge_documents(docs), NOW)
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.summoner_puuid for r in rows.collect()) == ["newest", "single"]
