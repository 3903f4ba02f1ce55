"""SimHash groups against a comparison of all pairs, on invented texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import fingerprints

SCHEMA = "doc_id long, text string, print string, rows string"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, ids):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[root(i)] = root(j)
    least = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [least.get(root(i)) for i in range(len(prints))]


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abÀé☃x", k=pick.randint(1, 7))) for _ in range(300)]
    base = pick.choices(words, k=1500)
    texts = [None, "", " \n", "one", "ONE two", "one two three", "ß" * 9000, "a\x0bb\x1cc d  e\tf"]
    texts += [" ".join(w if pick.random() > 0.002 else "new" for w in base) for _ in range(60)]
    texts += [texts[9].upper(), texts[9], texts[5]] + [" ".join(pick.choices(words, k=40)) for _ in range(30)]
    ids = [None if i in (1, 20) else i * 2 + 1 for i in range(len(texts))]
    ids[30] = ids[31]
    docs = spark.createDataFrame([(i, t, "kept", "out") for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    prints = [plain_fingerprint(t) for t in texts]
    want = sorted(map(repr, zip(ids, (f"{p:016x}" for p in prints), plain_groups(prints, ids))))
    got = fingerprints.fingerprint_groups(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(repr(tuple(r)) for r in got.collect()) == want
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [1000, 3])
def test_no_near_pair_is_lost(spark, crowded):
    pick = random.Random(8)
    prints = {pick.getrandbits(64) for _ in range(200)}
    for start in list(prints)[:40]:
        for _ in range(6):
            start ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 3)))
            prints.add(start)
    prints = sorted(prints)
    near = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [(a % 2**64, b % 2**64) for a, b in fingerprints.near_fingerprints(rows, crowded).collect()]
    assert {tuple(sorted(link)) for link in links} <= near
    if crowded == 1000:
        assert len(links) == len(near)
    assert _joined(prints, links) == _joined(prints, near)


def _joined(prints, links):
    group = {p: {p} for p in prints}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    return {min(g) for g in group.values()}, {p: min(g) for p, g in group.items()}


def test_one_code_word_lies_within_the_radius():
    values = np.random.default_rng(4).integers(0, 1 << 63, 500, dtype=np.uint64)
    _, at = fingerprints.anchors(values, 0)
    assert (at == np.arange(500)).all()


def test_anchors_meet_in_shuffles(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("print"))
    plan = fingerprints.near_fingerprints(prints)._jdf.queryExecution().toString()
    assert re.search(r"SortMergeJoin \[anchor#\d+L\], \[anchor#\d+L\], Inner", plan), plan
