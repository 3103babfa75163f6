"""The filter audit against a chain that is run document by document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from dropline.llm.filter_audit import FILTERS, failure_patterns, filter_interactions

LONG = " ".join(f"w{k}" for k in range(120))
#: Invented texts that fail none, one or several of the filters.
TEXTS = [LONG, LONG, LONG.upper(), LONG + " 5%", "word " * 150, "WORD " * 150 + "#", "short", "short", "", None, " \t\n", LONG + "\x0b", " x " * 100, "A|B", LONG]
DOCS = [(k * 3 % 17, t, "en" if k % 3 else None, "x") for k, t in enumerate(TEXTS)] + [(90, LONG, "", "x"), (91, "SHORT", "de", "x")]
LABELS = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 17, 2)] + [(90, None, 1)]


def expected(docs, labels):
    failing = {}
    for i, text, lang, _ in docs:
        t = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", t) if w]
        failing[i] = {f for f, bad in zip(FILTERS, (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), bool(re.search("[#$%&*|]", t)),
            any((u or "") == t and j < i for j, u, _, _ in docs))) if bad}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    shapley, rows = Counter(), {}
    for part in {lang or "" for _, _, lang, _ in docs}:
        for order in permutations(FILTERS):
            left = {i for i, _, lang, _ in docs if (lang or "") == part}
            everyone = set(left)
            for step, f in enumerate(order, 1):
                fails = {i for i in everyone if f in failing[i]}
                gone = fails & left
                redundant = len(fails - left)
                left -= gone
                shapley[part, f] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failing[i] == {f} for i in everyone), len(gone & good), len(gone & toxic)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def audit(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_interactions(failure_patterns(docs, labels)).collect()


def test_every_step_of_every_order_matches_a_chain_run_by_hand(spark):
    rows = audit(spark, DOCS, LABELS)
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected(DOCS, LABELS)
    assert len(rows) == 3 * 120 * 5


@pytest.mark.parametrize("docs", [[], [(None, None, None, None)], [(1, LONG, "en", None)] * 3])
def test_odd_tables(spark, docs):
    rows = audit(spark, docs, [(1, 1, 0), (1, 0, 1)])
    assert len(rows) == (600 if docs else 0)
    if len(docs) == 3:  # one row is kept, its repetitions are copies
        assert {(r.kept, r.good_lost, r.toxic_lost) for r in rows if r.filter_order == "EABCD" and r.step == 1} == {(1, 2, 2)}
