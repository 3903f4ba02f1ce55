"""Filter audits against a run of every order over invented documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

from storelens.llm import filter_audit


def plain_failures(text, seen):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}


def test_every_order_is_counted(spark):
    pick = random.Random(2)
    words = [a + b + c for a in "abcdeé" for b in "fghX" for c in "ijklmno"]
    rows = []
    for i in range(160):
        text = " ".join(pick.sample(words, pick.choice([20, 120])) + pick.choices(words[:9], k=pick.choice([0, 60])))
        text = pick.choice([text, text.upper(), text + " #", None, "", rows[i // 2][1] if i else text])
        rows.append((i * 5 % 161, text, pick.choice(["de", "en", None, ""]), "extra"))
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 150, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good string").repartition(4)
    marks = spark.createDataFrame(labels * 2, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(filter_audit.failure_counts(docs, marks)).collect()}

    seen, judged, label = set(), [], {i: (q == 1, t == 1) for i, q, t in labels}
    for doc_id, text, lang, _ in sorted(rows):
        judged.append((lang or "", plain_failures(text or "", seen), *label.get(doc_id, (False, False))))
        seen.add(text or "")
    want, shapley = {}, {}
    for part in {j[0] for j in judged}:
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order):
                gone = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                failing = [j for j in judged if j[0] == part and j[1][f]]
                want[part, "".join(order), step + 1] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(j[1].values()) == 1 for j in failing),
                    sum(j[2] for j in gone), sum(j[3] for j in gone))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit(filter_audit.failure_counts(docs.limit(0), marks.limit(0))).count() == 0


def test_rows_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "same", "de"), (None, "same", "de"), (7, "same", "en"), (7, "same", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {(r.part, bool(r.failed & filter_audit.REPEATED)): (r.docs, r.good) for r in filter_audit.failure_counts(docs, labels).collect()
              if r.docs}
    assert counts == {("de", True): (2, 0), ("en", True): (1, 0), ("en", False): (1, 0)}


def test_path_counts_cover_all_orders():
    reach, leave = filter_audit.path_counts(4)
    assert reach[-1] == leave[0] == 24 and reach[0b0101] == 2 and leave[0b0101] == 2
