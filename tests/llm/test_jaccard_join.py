"""The similarity join against a comparison of all pairs."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from ladderlake.llm.components import connected_components
from ladderlake.llm.jaccard_join import _maybe_texts_of, _postings, _shared, _texts_of, similar_documents
from ladderlake.llm.saved import saved_by
from ladderlake.sources.folder import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def components_by_all_pairs(rows):
    """Least doc_id per component, found by counting the overlap of every pair that shares a shingle."""
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = defaultdict(list)
    for i, own in enumerate(sets):
        overlap = defaultdict(int)
        for s in own:
            for j in seen[s]:
                overlap[j] += 1
            seen[s].append(i)
        for j, both in overlap.items():
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                a, b = find(i), find(j)
                parent[max(a, b, key=lambda k: rows[k][0])] = min(a, b, key=lambda k: rows[k][0])
    return [(rows[i][0], len(sets[i]), rows[find(i)][0]) for i in range(len(rows))]


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_documents(df).select("doc_id", "n_shingles", "component_id").collect())
    assert got == sorted(components_by_all_pairs(rows))


def test_documents_table(spark, sf_small):
    rows = [tuple(r) for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()]
    check(spark, rows)


def test_chain_of_edits_and_odd_rows(spark):
    """Made-up texts: a chain whose ends are unlike, short texts, blanks, case, repeats and a very long text."""
    words = [f"w{i}" for i in range(60)]
    chain = []
    for step in range(12):
        chain.append(" ".join([f"n{step}_{i}" for i in range(3 * step)] + words[3 * step :]))
    texts = [*chain, *chain[:3], None, "", " \n\t ", "one", "ONE", "one two three four", "one two three four five", "One  two\nthree four five"]
    texts += ["A b c d e f g h", "a b c d e f g x", " ".join(f"long{i % 5000}" for i in range(40000)), " ".join(words * 3)]
    check(spark, [(1000 - i, t) for i, t in enumerate(texts)])


def test_many_close_copies_and_a_common_passage(spark):
    """Made-up texts: a large group of near copies, and a passage that unrelated texts share."""
    base = [f"b{i}" for i in range(100)]
    rows = []
    for i in range(300):
        copy = list(base)
        copy[i % 100] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    for i in range(300, 500):
        rows.append((i, " ".join([f"own{i}_{k}" for k in range(20)] + base[:40])))
    check(spark, rows)


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    clash = spark.createDataFrame([(1, "a b c d e f", 5, 6), (2, "a b c d e f", 7, 8)], "doc_id int, text string, node int, shingles int")
    assert {tuple(r) for r in similar_documents(clash).collect()} == {(1, 2, 1), (2, 2, 1)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges).count() == 200
    assert connected_components(edges.limit(0)).count() == 0


def test_slices_return_few_rows_however_many_copies(spark):
    """Made-up texts: the rows that slices of the shingle space return do not grow with the copies."""
    def rows_returned(copies):
        texts = [(i, " ".join(f"b{k}" if k != i % 90 else f"edit{i}" for k in range(90))) for i in range(copies)]
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
        sent = docs.select("text").mapInArrow(_postings(8), "slice int, nodes array<long>, counts array<int>, values binary")
        return sent.groupBy("slice").applyInArrow(_shared(8), "bucket int, nodes array<long>, counts array<int>").count()

    assert rows_returned(400) <= 64 and rows_returned(1600) <= 64


def test_linked_sets_show_among_their_least_shingles(spark):
    """Made-up texts at the very threshold, of many lengths: the first comparison leaves out no set that links."""
    rows = []
    for n in range(1, 120):
        shared = [f"s{n}_{k}" for k in range(n + 4)]
        extra = [f"x{n}_{k}" for k in range(n // 3)]  # n shingles in common of n + n // 3
        rows += [(2 * n, " ".join(shared)), (2 * n + 1, " ".join(shared + extra))]
    check(spark, rows)


def test_only_likely_texts_are_shuffled(spark):
    """Made-up texts: those of a few chosen rows are found, null ids and texts included, and the others told apart before the shuffle."""
    docs = spark.createDataFrame([(i if i % 7 else None, f"text {i}" if i % 11 else None) for i in range(3000)], "doc_id long, text string")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    classes = hashed.where("doc_id is null or doc_id < 50").select(F.struct("doc_id", "text_hash").alias("text_of"))
    got = _texts_of(hashed, classes)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "")
    assert sorted(map(key, got.collect())) == sorted(map(key, docs.where("doc_id is null or doc_id < 50").collect()))


def test_sets_are_joined_without_a_shuffle(spark):
    """Rows saved in buckets of a column are joined on it where they lie, and the catalog keeps no table of them."""
    sets = spark.range(500).select(F.col("id").alias("node"), F.array("id", "id").alias("shingles"))
    kept = saved_by(sets.repartition("node"), "node", "sets")
    pairs = spark.range(0, 500, 5).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    joined = pairs.join(kept.hint("merge").select(F.col("node").alias("b"), "shingles"), "b")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert {(r.a, r.b, *r.shingles) for r in joined.collect()} == {(i, i + 1, i + 1, i + 1) for i in range(0, 500, 5)}
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("sets_")]


def test_likely_texts_are_found_without_a_shuffle(spark):
    """Made-up texts: all rows that classes take their texts from are among those that a bit map lets through, few others are."""
    docs = spark.createDataFrame([(i if i % 7 else None, f"text {i}" if i % 11 else None) for i in range(3000)], "doc_id long, text string")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    wanted = hashed.where("doc_id is null or doc_id < 50")
    got = _maybe_texts_of(hashed, wanted.select(F.struct("doc_id", "text_hash").alias("text_of")))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(text_hash" not in plan
    assert wanted.exceptAll(got.select(wanted.columns)).isEmpty() and got.count() < wanted.count() + 400
