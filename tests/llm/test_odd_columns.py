"""Clashing column names, missing ids and very long texts. All documents are made up for the tests."""

import time

import numpy as np

from ladderlake.llm import jobs
from ladderlake.llm.jaccard_join import one_of_each_group
from ladderlake.llm.repeats import _least_ahead
from ladderlake.llm.toxicity import best_runs


def test_repeating_documents_keeps_columns_of_any_name(spark):
    rows = [(i, "one two three", "web", i, f"m{i}", "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, col long, mix string, `a.b` string")
    out = jobs.repeat_by_source(spark, docs, "")
    assert out.columns == docs.columns
    got = [tuple(r) for r in out.collect()]
    assert got and set(got) <= set(rows)


def test_near_copies_without_ids(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:-3]), " ".join(words[3:])]
    docs = spark.createDataFrame([(None, text) for text in texts] + [(5, "something else")], "doc_id long, text string")
    assert sorted(len(r.text.split()) for r in one_of_each_group(docs).collect())[0] == 2
    assert one_of_each_group(docs).count() == 2


def test_scan_for_toxic_runs_is_linear():
    scores = np.tile([1.0, -1.0 - 1e-9], 200_000)
    start = time.process_time()
    assert len(best_runs(scores)) == 200_000
    assert time.process_time() - start < 20


def test_least_ahead():
    values = np.random.default_rng(1).integers(0, 1000, 60).astype(np.uint64)
    for width in (1, 2, 5, 18, 70):
        assert _least_ahead(values, width).tolist() == [min(values[i : i + width]) for i in range(60)]
    assert len(_least_ahead(values[:0], 18)) == 0
