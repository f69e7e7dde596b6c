import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

from quietude.llm import repair


def cheapest(turns):
    """Try every edit of every turn and up to two added turns in each gap. turns: (initial, breaks off, must go)."""
    best = None
    options = [[("D", 2, "")] if must_go else [("D", 2, ""), ("K", 5 * off, initial), ("R", 1 + 5 * off, "u"), ("R", 1 + 5 * off, "a")]
               for initial, off, must_go in turns]
    gaps = [("I" * len(added), 5 * len(added), added) for added in ("", "u", "a", "ua", "au")]
    for edits in product(*options):
        for added in product(gaps, repeat=len(turns) + 1):
            steps = [added[0], *[s for pair in zip(edits, added[1:]) for s in pair]]
            if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
                found = sum(s[1] for s in steps), "".join(s[0] for s in steps)
                best = min(best or found, found)
    return best


def symbol(initial, off, must_go):
    return repair.MUST_GO if must_go else "sua".find(initial) % 4 + 4 * off


def test_repairs_are_the_cheapest_and_least(spark):
    random.seed(5)
    tables = repair.BlockTables()
    cases = [()] + [tuple((random.choice("suax"), random.random() < .3, random.random() < .2) for _ in range(n))
                    for n in (1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3)]
    for turns in cases:
        cost, edits, last = tables.repair(bytes(symbol(*t) for t in turns))
        assert (cost, "".join(edits) + last) == cheapest(turns)


def test_blocks_agree_with_single_turns():
    random.seed(6)
    tables = repair.BlockTables()
    for n in range(4, 40):
        symbols = bytes(random.randrange(9) for _ in range(n))

        @cache
        def best(i, state, added=0):
            if i == n and state in repair.FINISHED:
                return 0, ""
            return min((cost + rest[0], name + rest[1]) for name, cost, to, uses in repair._choices(symbols[i] if i < n else None, state)
                       if uses or added < 3 for rest in [best(i + uses, to, 0 if uses else added + 1)])

        cost, edits, last = tables.repair(symbols)
        assert (cost, "".join(edits) + last) == best(0, repair.BEGIN)


def test_reports_of_odd_conversations(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),  # made-up chat turns
            (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Well, I"), (2, 5, "assistant", "So?\n"),
            (3, None, None, None), (3, 2, "user", " \t"), (None, 1, "user", "Why?"), (None, 2, "bot", "Because."),
            *[(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS cost")
    repaired = repair.repaired_turns(spark, turns)
    got = {r["conv_id"]: r for r in repair.conversation_reports(repaired).collect()}
    hashed = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", hashed("system:Rules.", "user:Hi.", "assistant:Hello."))
    assert tuple(got[2])[1:] == (2, 0, 1, 1, 2, 4, "KDDK", hashed("user:Hi.", "assistant:So?\n"))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", hashed(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 1, 1, "KR", hashed("user:Why?", "assistant:Because."))
    assert got[4]["audit"] == "K" * 3000 and got[4]["cost"] == 0
    lines = defaultdict(list)
    for r in repaired.collect():
        lines[r["conv_id"]].append((r["edit"], r["fault"], r["new_role"]))
    assert lines[2] == [("K", None, "user"), ("D", "duplicate", None), ("D", "truncated", None), ("K", None, "assistant")]
    assert repair.conversation_reports(repair.repaired_turns(spark, turns.limit(0))).count() == 0
