"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from ladderlake.llm.spellings import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(a) + 1 == len(b) and a[same:] == b[same + 1 :])


def brute_force(texts, min_length, min_count, ratio):
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda o: (-words[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= ratio * words[word]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def edited(rng, word):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", "e", "é", "É"]) + word[at + rng.randint(0, 1) :]


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.choice([3, 4, 5, 6, 39, 40, 41, 42, 80]))) for _ in range(150)]
    for _ in range(3):
        words += [edited(rng, rng.choice(words)) for _ in range(200)]
    chain = ["nearest"] * 2000 + ["neareste"] * 150 + ["nearestee"] * 12 + ["nearesteee"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(40)]
    texts += [" ".join(chain), None, "", "×÷ ABCdeX-abcdex", "ab" * 40_000, "ab" * 40_000 + "c"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    for options in ({"min_length": 3, "min_count": 1, "ratio": 10}, {"min_length": 7, "min_count": 2, "ratio": 2}):
        got = [tuple(row) for row in spelling_variants(docs, **options).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(texts, **options)


def test_alphabet_size_changes_nothing(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(300)}
    vocabulary = spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    wanted = {(a, b) for a in words for b in words if one_edit(a, b)}
    for symbols in (1, 2, 8):
        got = [(r.word, r.near) for r in near_words(vocabulary, symbols).collect()]
        assert len(got) == len(set(got)) and set(got) == wanted


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("1 2",)], "text string")).count() == 0
