import re
from collections import Counter, defaultdict
from itertools import permutations

from quietude.llm import audit


def test_intervals_cover_each_order_once():
    table = defaultdict(int)
    for mask, step, rank, change in audit.removal_edges(4):
        for later in range(rank, 24):
            table[mask, step, later] += change
    for rank, order in enumerate(permutations(range(4))):
        for mask in range(1, 16):
            gone = next(i for i, f in enumerate(order, 1) if mask >> f & 1)
            assert [table[mask, step, rank] for step in range(1, 5)] == [int(step == gone) for step in range(1, 5)]


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search("[#$%&*|]", text)), ("E", copy)) if fails}


def test_all_orders_match_a_run_of_each(spark, odd_documents, no_documents):
    made_up = spark.createDataFrame(
        [(300 + i, " ".join(f"{'W' if i % 2 else 'w'}{j}" for j in range(20 * i)) + "|" * (i % 3), "en", "a", 0) for i in range(8)],
        "doc_id long, text string, lang string, source string, n_chars int")
    docs = odd_documents.select(*made_up.columns).union(made_up)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 310, 2)] + [(None, 1, 1), (3, 1, None), (3, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    good = {r["doc_id"] for r in labels.collect() if r["quality"] == 1} - {None}
    toxic = {r["doc_id"] for r in labels.collect() if r["toxic"] == 1} - {None}
    rows = [(r["doc_id"], r["text"] or "", r["source"] or "") for r in docs.collect()]
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    judged = [(i, part, failures(text, i is not None and smallest[text] < i)) for i, text, part in rows]
    expected, removed_by = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = judged
        for step, f in enumerate(order, 1):
            gone, left = [r for r in left if f in r[2]], [r for r in left if f not in r[2]]
            for part in {r[1] for r in judged}:
                mine = [r for r in gone if r[1] == part]
                failing = [r for r in judged if r[1] == part and f in r[2]]
                removed_by[part, f] += len(mine)
                expected[part, order, step] = (
                    sum(r[1] == part for r in left), len(mine), len(failing) - len(mine), sum(r[2] == {f} for r in failing),
                    sum(r[0] in good for r in mine), sum(r[0] in toxic for r in mine))
    got = audit.audit_documents(spark, docs, labels).collect()
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[3:9] == expected[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]
    assert audit.audit_documents(spark, no_documents, labels).count() == 0
