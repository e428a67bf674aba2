"""Match histories from a service that answers page by page.

A request asks for the matches that one player started in a time window. Its
pages are asked for in turn, inside the task that holds the request, until one
is short or empty. A request that fails on any page gives no list at all.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlake.functions.json import string_array
from ladderlake.functions.keys import history_key
from ladderlake.sources.lake import ANSWER_FIELDS, read_through
from ladderlake.sources.store import DocumentStore

PAGE_SIZE = 100
BAD_BODY = 502  # the status noted for a page that is not a list of ids
REQUEST = ["puuid", "match_type", "start_time", "end_time"]


def read_pages(ask: Callable[[int, int], tuple[int, str | None]], page_size: int = PAGE_SIZE) -> tuple[int, str | None]:
    """Status 200 and all ids as a JSON array, or the status of the first page that failed.

    ``ask(start, count)`` returns the status and body of one page.
    """
    ids: list[str] = []
    while True:
        status, body = ask(len(ids), page_size)
        if status != 200:
            return status, None
        try:
            page = json.loads(body)
        except (TypeError, ValueError):
            return BAD_BODY, None
        if not isinstance(page, list) or not all(isinstance(match_id, str) for match_id in page):
            return BAD_BODY, None
        ids += page
        if len(page) < page_size:
            return 200, json.dumps(ids, ensure_ascii=False, separators=(",", ":"))


def _answered(requests: pd.DataFrame, answers: list[tuple[int, str | None]]) -> pd.DataFrame:
    statuses = pd.Series([status for status, _ in answers], index=requests.index, dtype="int64")
    return requests.assign(status=statuses, payload=pd.Series([body for _, body in answers], index=requests.index, dtype=object))


class HistoryService:
    """Answers history requests by calling ``fetch("history", params) -> (status, body)`` for each page.

    ``params`` holds the request's fields, ``start`` and ``count``. ``fetch`` must be
    importable on the workers; ``parallelism`` bounds how many tasks call it at once.
    """

    def __init__(self, fetch: Callable[[str, dict], tuple[int, str | None]], parallelism: int = 8, page_size: int = PAGE_SIZE):
        self.fetch, self.parallelism, self.page_size = fetch, parallelism, page_size

    def answer(self, requests: DataFrame) -> DataFrame:
        fetch, page_size = self.fetch, self.page_size

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                asked = batch[REQUEST].to_dict("records")
                yield _answered(
                    batch, [read_pages(lambda start, count: fetch("history", {**r, "start": start, "count": count}), page_size) for r in asked]
                )

        return requests.repartition(self.parallelism).mapInPandas(call, StructType([*requests.schema.fields, *ANSWER_FIELDS]))


class RecordedGames:
    """Answers history requests from a table of games, in place of the live service.

    ``games`` has ``puuid``, ``match_type``, ``match_id``, ``game_start`` (epoch ms) and
    ``status``. A page lists the games that start in the window, newest first, and fails
    with the status of a game on it that is not 200. A task holds one player's games.
    """

    def __init__(self, games: DataFrame, page_size: int = PAGE_SIZE):
        self.games = games.select("puuid", "match_type", "match_id", "game_start", "status")
        self.page_size = page_size

    def answer(self, requests: DataFrame) -> DataFrame:
        page_size, player = self.page_size, ["puuid", "match_type"]

        def serve(asked: pd.DataFrame, games: pd.DataFrame) -> pd.DataFrame:
            games = games.sort_values(["game_start", "match_id"], ascending=[False, True])

            def pages(start_time: int, end_time: int):
                listed = games[(games["game_start"] >= start_time * 1000) & (games["game_start"] < end_time * 1000)]

                def ask(start: int, count: int) -> tuple[int, str | None]:
                    page = listed.iloc[start : start + count]
                    failed = page.loc[page["status"] != 200, "status"]
                    return (int(failed.iloc[0]), None) if len(failed) else (200, json.dumps(page["match_id"].tolist()))

                return ask

            return _answered(asked, [read_pages(pages(start, end), page_size) for start, end in zip(asked["start_time"], asked["end_time"])])

        known = self.games.join(requests.select(*player).distinct(), player, "left_semi")
        schema = StructType([*requests.schema.fields, *ANSWER_FIELDS])
        return requests.groupBy(*player).cogroup(known.groupBy(*player)).applyInPandas(serve, schema)


def history_read_through(spark: SparkSession, wanted: DataFrame, store: DocumentStore, service, as_of: dt.datetime) -> DataFrame:
    """The match ids of each distinct request in ``wanted``: stored ones, or those the service lists.

    Only requests without a live stored list are asked for. Complete lists are
    stored, empty ones too; failed requests are not, so a later run asks for them again.
    Returns the request's fields, ``source`` ('stored', 'fetched' or 'failed'),
    ``status`` and ``match_ids`` (NULL if failed).
    """
    requests = wanted.select(*REQUEST).distinct()
    got = read_through(spark, requests, history_key(*REQUEST), store, service, as_of)
    ids = F.when(F.col("source") != "failed", string_array("payload"))
    return got.select(*REQUEST, "source", "status", ids.alias("match_ids"))
