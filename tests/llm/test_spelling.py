"""Spelling variants against a comparison of all pairs, on invented words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storelens.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    rows = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_apart(v, w))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[w] = [form, w, n, len(near), words[form] if form else None]
    for w in rows:
        while rows[rows[w][1]][0]:
            rows[w][1] = rows[rows[w][1]][0]
    return {w: tuple(v) for w, v in rows.items()}


@pytest.mark.parametrize("queries", [8192, 40])
def test_variants_equal_those_of_all_pairs(spark, queries):
    pick = random.Random(6)
    stems = ["".join(pick.choices("abé", k=pick.randint(4, 8))) for _ in range(90)]
    stems += ["".join(pick.choices("ÀbC", k=5)) for _ in range(150)] + ["x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149]
    words = [w for w in stems for _ in range(pick.choice([1, 2, 3, 6, 12, 25]))] * 2
    for _ in range(800):
        word = pick.choice(stems)
        at = pick.randrange(len(word))
        words += [pick.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1:]])] * pick.choice([1, 3])
    pick.shuffle(words)
    texts = [None, "", "12 34", *(" ".join(words[i:i + 50]) for i in range(0, len(words), 50))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    want = plain_variants(texts)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, queries=queries).collect()}
    assert got == want and any(v[0] and v[1] != v[0] for v in want.values())


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
