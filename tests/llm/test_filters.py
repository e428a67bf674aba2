"""Toxicity scores, benchmark leaks and licence findings on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ladderlake.llm.leaks import Finder, find_leaks, fingerprints, weighted_similarity, without_leaks
from ladderlake.llm.licenses import KNOWN, TEXTS, find_licenses, known_licenses, notices
from ladderlake.llm.toxicity import best_runs, score_documents, train, without_toxic
from ladderlake.llm.words import split_words

TEXT = "doc_id long, text string, source string"


def made_up(n, seed):
    """Documents of harmless words; every fifth has a few of the words "badword" and "vileness..." with any ending."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randint(30, 300))]
        if i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["badword", f"vileness{rng.randrange(10**6)}"])
        rows.append((i, " ".join(words), None))
    return rows


def test_toxicity_on_unseen_documents(spark):
    known, unseen = made_up(1500, 1), made_up(500, 2)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i, *_ in known] + [(None, 1, 1), (7, None, 1)], "doc_id long, toxic int, quality int")
    model = train(spark.createDataFrame(known, TEXT), labels)
    odd = [(9001, None, None), (9001, "", None), (None, "w1 " * 30000, None)]
    docs = spark.createDataFrame(unseen + odd, TEXT)
    got = score_documents(docs, model).collect()
    assert len(got) == 503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    right = [r.predicted == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and r.doc_id < 9000]
    assert np.mean(right) > 0.97
    assert not any(r.predicted for r in got if r.doc_id == 9001)
    assert sorted(r.doc_id or -1 for r in without_toxic(docs, model).collect()) == sorted(r.doc_id or -1 for r in got if not r.predicted)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame(made_up(5, 3), TEXT)
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_documents(docs, model).collect()} == {0.5}
    assert score_documents(docs.limit(0), model).count() == 0


def test_maximal_scoring_runs():
    """Every run found is the best within reach: compared with a recursive search for the best run."""
    rng = np.random.default_rng(5)

    def search(scores, at=0):
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[j] - sums[i], i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return search(scores[:i], at) + [(at + i, at + j)] + search(scores[j:], at + j)

    for _ in range(50):
        scores = rng.normal(-0.3, 1, rng.integers(0, 25))
        assert [r[:2] for r in best_runs(scores)] == search(scores)


def test_leaks_at_every_place(spark):
    rng = random.Random(4)
    words = lambda n: [f"t{rng.randrange(500)}" for _ in range(n)]
    items = [(k, " ".join(words(n))) for k, n in enumerate([1, 3, 8, 15, 20, 31, 60, 200])]
    docs, want = [], set()
    for k, text in items[2:]:
        for shift in range(0, 40, 3):
            doc = len(docs)
            docs.append((doc, " ".join(words(shift) + [text.upper()] + words(50)), "s"))
            want.add((doc, str(k)))
    docs += [(1000 + i, " ".join(words(300)), "s") for i in range(50)] + [(2000, None, "s"), (2001, "", "s")]
    items = spark.createDataFrame([(str(k), t, 1) for k, t in items[2:]] + [("none", None, 1), ("blank", " ", 1)], "item_id string, text string, doc_id int")
    frame = spark.createDataFrame(docs, TEXT)
    got = find_leaks(frame, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert {r.doc_id for r in without_leaks(frame, items).collect()} == {d[0] for d in docs} - {d for d, _ in want}
    assert find_leaks(frame, items.limit(0)).count() == 0 and find_leaks(frame.limit(0), items).count() == 0


def test_edited_and_cut_leaks():
    """Copies that are cut at either end, or have words changed or dropped, and still reach the threshold: measured recall 1."""
    rng = random.Random(6)
    words = lambda n: [f"t{rng.randrange(5000)}" for _ in range(n)]
    items = [words(n) for n in (15, 16, 18, 20, 31, 45, 60, 120, 200) for _ in range(10)]
    shingles = lambda text: Counter(tuple(text[i : i + 5]) for i in range(len(text) - 4))
    docs, want, kinds = [], set(), Counter()
    for k, item in enumerate(items):
        for kind in ("first words cut", "last words cut", "word dropped", "word changed") * 10:
            at = rng.randrange(len(item))
            cut = rng.randint(1, max(1, len(item) // 5))
            copy = {"first words cut": item[cut:], "last words cut": item[:-cut], "word dropped": item[:at] + item[at + 1 :], "word changed": item[:at] + ["new"] + item[at + 1 :]}[kind]
            if weighted_similarity(shingles(item), shingles(copy)) >= 0.75:
                want.add((len(docs), k))
                kinds[kind] += 1
            docs.append(" ".join(words(rng.choice([0, 7, 39])) + copy + words(rng.choice([0, 30]))))
    hashes = split_words(pa.array([" ".join(item) for item in items]), True)
    finder = Finder([(k, hashes.hashes[a:b]) for k, (a, b) in enumerate(zip(hashes.first, hashes.first[1:]))])
    got = {(text, finder.items[item][0]) for text, item, *_ in finder.find(pa.array(docs))}
    assert min(kinds.values()) > 100 and len(kinds) == 4
    assert len(want & got) / len(want) == 1


def test_window_fingerprints_are_majorities_of_bits():
    hashes = np.random.default_rng(1).integers(0, 2**63, 200, dtype=np.uint64)
    most = lambda own: sum(1 << k for k in range(64) if 2 * sum(int(h) >> k & 1 for h in own) > 9)
    want = [most(hashes[i : i + 9]) for i in range(0, 192, 4)]
    assert fingerprints(hashes, [(20, 3), (9, 4)])[1].tolist() == want


def test_licenses_in_other_dress(spark):
    mit = KNOWN[0][1]
    dressed = "Copyright (c) 2001 Someone\r\n" + mit.replace(",", " ,").replace("LIABLE", "liable").replace("\n", "\r\n\r\n")
    docs = [(1, dressed, ""), (2, "text\nreleased under the MIT licence\nmore", ""), (3, mit + " not", ""), (4, None, ""), (5, "Copyright 2020 A", ""), (6, "", ""), (2, "x", "")]
    got = find_licenses(spark.createDataFrame(docs, TEXT), known_licenses(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, "MIT", -1), (2, "MIT", 1)]


def test_notices_equal_a_plain_comparison_of_words(spark):
    """Every line is held against every notice, as words without case or punctuation; versions may be written in any way."""
    def words(line):
        line = re.sub(r"[\W_]+", " ", line.lower().replace("licence", "license")).strip()
        return re.sub(r"\b(version |version|v |v)(?=\d)", "v", line)

    lines = [
        'Licensed under the Apache License, Version 2.0 (the "License");', "Licensed under the Apache License, v2.0", "licensed under the apache licence v 2.0!", "# SPDX-License-Identifier: MIT",
        "This project is licensed under the GNU General Public License, version 3.", "Released under GPL v3.", "Licensed under conversion 2.", "This program is released under the GPL conversion 3.",
        "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.", "Licensed under the MIT License and more", "version", "",
    ]
    known = {words(text): name for name, text in notices()}
    want = [(7, known[words(line)], i) for i, line in enumerate(lines) if words(line) in known]
    got = find_licenses(spark.createDataFrame([(7, "\n".join(lines), "")], TEXT), known_licenses(spark)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) == 8


def test_whole_licenses_under_any_title(spark):
    body = KNOWN[0][1].split("\n", 1)[1]
    want = [("MIT", body), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2001 Someone\n\n" + body)]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        want += [(path.stem, text), (path.stem, text.lstrip().split("\n\n", 1)[1])]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {name for name, _ in want}
    terms = (TEXTS / "Apache-2.0.txt").read_text("utf-8").split("   APPENDIX")[0]
    want.append(("Apache-2.0", terms))
    docs = spark.createDataFrame([(i, text, "") for i, (_, text) in enumerate(want)], TEXT)
    got = find_licenses(docs, known_licenses(spark)).where("line = -1").collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(want)]
