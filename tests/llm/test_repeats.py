"""Removal of repeated passages against a count of every run of words."""

import re
from collections import Counter

from ladderlake.llm.repeats import remove_repeated_passages
from ladderlake.sources.folder import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_counting(rows, length):
    texts = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def check(spark, rows, length=35):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, length).collect()]
    assert sorted(got, key=str) == by_counting(rows, length)


def test_documents_table(spark, sf_small):
    check(spark, [tuple(r) for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()])


def test_every_offset_and_odd_rows(spark):
    """Made-up texts: one passage at every offset, runs one word short of the length, periodic, empty and repeated rows."""
    passage = [f"p{i}" for i in range(35)]
    rows = [(i, " ".join([f"a{i}_{k}" for k in range(i)] + passage + ["é ü"] * (i % 3))) for i in range(40)]
    rows += [(100, " ".join([*(f"q{i}" for i in range(34)), "x"])), (101, " ".join([*(f"q{i}" for i in range(34)), "y"]))]
    rows += [(102, "tick tock " * 40), (103, None), (104, ""), (105, " \n "), (None, "short text"), (106, "one word")]
    rows += [(107, "\t".join(f"r{i}" for i in range(50)))] * 2 + [(108, " ".join(f"v{i % 7000}" for i in range(20000)))]
    check(spark, rows)


def test_other_lengths_and_empty_table(spark):
    check(spark, [(1, "a b c d e"), (2, "x b c d y"), (3, "b c d")], 3)
    check(spark, [(1, "a b"), (2, "b a b a")], 1)
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string, row int")).count() == 0
