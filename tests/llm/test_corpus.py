"""Mixing, line repeats, fingerprints, archives and the pipeline."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from ladderlake.llm.fingerprints import fingerprint_documents
from ladderlake.llm.fixity import archive_layout, damaged_records
from ladderlake.llm.mixing import mix_sources, source_targets
from ladderlake.sources.folder import read_table


def shared_out(sizes):
    """Targets by giving out what is over again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, budget = {}, set(names), 1.5 * sum(sizes.values())
    while left:
        level = budget / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in left}
        for s in over:
            target[s] = 2 * sizes[s]
            budget -= target[s]
        left -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "ä": 5000, None: 70, "B": 0}, {"x": 7}, {"x": 0}, {str(i): i * i for i in range(40)}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(shared_out(sizes))


def test_mix_comes_near_targets(spark):
    rows = [(i % 900, " ".join(["w"] * (i * 37 % 211)), [None, "b", "c", "a"][min(i % 7, 3)], i) for i in range(4000)]
    rows += [(5000, None, "a", 1), (5001, "x", "only", 1), (1, "w w", "b", 1), (1, "w w", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    mixed = mix_sources(docs)
    got = mixed.select("doc_id", "text", "source", "target", "mix.size", "mix.copies", F.col("mix.target").alias("aim")).collect()
    assert len(got) == len(rows) and got == mix_sources(docs).select(mixed.columns[:4] + ["mix.size", "mix.copies", F.col("mix.target").alias("aim")]).collect()
    taken, aim = defaultdict(int), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        aim[r.source] = r.aim
    assert all(abs(taken[s] - aim[s]) <= max(0.02 * aim[s], 211) for s in aim)
    assert mix_sources(docs.limit(0)).count() == 0


def distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def test_fingerprints_and_edited_texts(spark, sf_small):
    rows = [tuple(r) for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()]
    rows += [(10**9, None), (10**9 + 1, "é"), (10**9 + 2, rows[0][1]), (10**9 + 3, "ab " * 20000)]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    ordered = sorted(rows, reverse=True)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[doc_id].n_chars == len(text) and got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[10**9 + 2].fingerprint == got[rows[0][0]].fingerprint
    large = [r for r in got.values() if r.n_chars > 1000 and r.doc_id < 10**9]
    assert sum(r.near_edited > r.near_next for r in large) > 0.95 * len(large)
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_damage_is_located(spark):
    pages = [(i, f"http://host/{i}", "x" * (i * 997 % 5000)) for i in range(800)] + [(None, None, None), (5, "http://host/5", "again")]
    kind = "page_id long, url string, html string"
    ours = archive_layout(spark.createDataFrame(pages, kind), 3)
    assert damaged_records(ours, ours).count() == 0
    bad = [(i, u, "y" + h[1:] if i in (17, 400) else h) for i, u, h in pages]
    got = damaged_records(ours, archive_layout(spark.createDataFrame(bad, kind), 3)).collect()
    assert sorted((r.record_id, r.state) for r in got) == [(17, "changed"), (400, "changed")]
    last = ours.where("file = 0").orderBy(F.desc("offset")).first()
    lost = damaged_records(ours, ours.where((F.col("file") != 0) | (F.col("offset") != last.offset))).collect()
    assert [(r.record_id, r.state) for r in lost] == [(last.record_id, "missing")]
    assert damaged_records(ours.limit(0), ours.limit(0)).count() == 0


def test_damage_equals_a_comparison_of_all_records(spark):
    """Replicas with random changes, losses and additions of records, against plain sets of records."""
    rng = random.Random(8)
    pages = {i: "x" * rng.randrange(9000) + str(i) for i in range(600)}
    copy = {i: html[:-1] + "?" if rng.random() < 0.05 else html for i, html in pages.items() if rng.random() > 0.03}
    copy |= {i: f"new {i}" for i in range(1000, 1012)}
    layout = lambda held: archive_layout(spark.createDataFrame([(i, f"http://host/{i}", h) for i, h in held.items()], "page_id long, url string, html string"), 2)
    want = {(i, "missing") for i in pages.keys() - copy.keys()} | {(i, "extra") for i in copy.keys() - pages.keys()}
    want |= {(i, "changed") for i in pages.keys() & copy.keys() if pages[i] != copy[i]}
    got = damaged_records(layout(pages), layout(copy)).collect()
    assert len(got) == len(want) and {(r.record_id, r.state) for r in got} == want


def test_damage_that_moves_records_is_located(spark):
    pages = [(i, f"http://host/{i}", "x" * (i * 997 % 5000)) for i in range(800)] + [(None, None, "a"), (None, None, "b"), (5, "http://host/5", "again")]
    kind = "page_id long, url string, html string"
    ours = archive_layout(spark.createDataFrame(pages, kind), 3)
    bad = [(i, u, h[:-1] if i in (17, 400) else h) for i, u, h in pages if i != 30] + [(9000, "http://host/9000", "new"), (5, "http://host/5", "again")]
    got = damaged_records(ours, archive_layout(spark.createDataFrame(bad, kind), 3)).collect()
    assert sorted((r.record_id, r.state) for r in got) == [(5, "extra"), (17, "changed"), (30, "missing"), (400, "changed"), (9000, "extra")]
    renamed = ours.withColumn("record_id", F.when(F.col("record_id") == 17, -17).otherwise(F.col("record_id"))).withColumn("digest", F.when(F.col("record_id") == -17, "?").otherwise(F.col("digest")))
    assert [(r.record_id, r.state) for r in damaged_records(ours, renamed).collect()] == [(17, "changed")]


def test_pipeline(spark, sf_small):
    import corpus_pipeline

    docs = read_table(spark, sf_small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count()
        assert stage(spark, docs.limit(0), sf_small).count() == 0
        docs = kept
    out = corpus_pipeline.run(spark, sf_small)
    assert out.count() > 0 and out.where("n_tokens < 1").count() == 0
