"""Repair the turn order of chat conversations with the cheapest edits, found through precomputed block tables."""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.session import ship_package

SPACE = r"[\x20\x09-\x0D]"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # for a turn that breaks off and stays
# where a conversation stands: before its first turn, or after a system, user or assistant turn
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the turn that may be added next, other than a system turn
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
FINISHED = (BEGIN, ASSISTANT)
# a turn's symbol: what its role begins with (s, u, a, other), + 4 if it breaks off; the last one must go
MUST_GO, SYMBOLS = 8, 9
BLOCK = 4


def _kept(symbol: int, state: int) -> int | None:
    """The state after keeping a turn with its role, or None where that role can't follow."""
    role = symbol % 4
    if role == 0:
        return SYSTEM if state == BEGIN else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


def _choices(symbol: int | None, state: int) -> list[tuple[str, int, int, bool]]:
    """Edits in ASCII order: (initial, cost, next state, whether they use up the turn)."""
    insert = (INSERT, COSTS[INSERT], NEXT[state], False)
    if symbol is None:
        return [insert]
    found = [(DELETE, COSTS[DELETE], state, True), insert]
    if symbol != MUST_GO:
        more = TRUNCATED_COST if symbol >= 4 else 0
        kept = _kept(symbol, state)
        if kept is not None:
            found.append((KEEP, COSTS[KEEP] + more, kept, True))
        found.append((REROLE, COSTS[REROLE] + more, NEXT[state], True))
    return found


def _before(symbol: int | None, after: tuple[float, ...]) -> tuple[float, ...]:
    """The least cost to finish from each state before a turn, given those after it."""
    costs = [min([cost + after[to] for _, cost, to, uses in _choices(symbol, state) if uses], default=after[state])
             for state in range(4)]
    for _ in range(3):  # added turns may follow each other
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Transitions of the cost vector for every block of symbols.

    A vector holds the least cost to finish from each state. Less its smallest entry, it takes only a few
    values, which are numbered. `to[k][block, v]` is the vector before a block of k symbols if v holds after
    it, `plus[k]` the cost that the smallest entry gains. Blocks are numbers in base 9, first symbol first.
    """

    def __init__(self):
        end = _before(None, tuple(0 if state in FINISHED else float("inf") for state in range(4)))
        self.vectors, numbers, one, gain = [end], {end: 0}, [], []
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(cost - least for cost in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                one.append(numbers[costs])
                gain.append(least)
        self.to = {1: np.array(one).reshape(-1, SYMBOLS).T}
        self.plus = {1: np.array(gain, np.int64).reshape(-1, SYMBOLS).T}
        for k in range(2, BLOCK + 1):
            later, cost = self.to[k - 1], self.plus[k - 1]
            self.to[k] = self.to[1][:, later].reshape(-1, later.shape[1])
            self.plus[k] = (self.plus[1][:, later] + cost).reshape(-1, later.shape[1])
        self.rows = {k: (t.tolist(), self.plus[k].tolist()) for k, t in self.to.items()}
        self.expand = lru_cache(200_000)(self._expand)

    def _expand(self, block: tuple[int, ...], after: int, state: int) -> tuple[tuple[str, ...], int]:
        """The edits of a block's turns and the state after them.

        Vectors are worked out from the block's end to its start; then each turn takes the first edit in ASCII
        order that still leads to the least cost, so that of all cheapest repairs the ASCII-least one is found.
        """
        vectors = [self.vectors[after]]
        for symbol in reversed(block):
            vectors.append(_before(symbol, vectors[-1]))
        edits = []
        for symbol, now, later in zip(block, vectors[::-1], vectors[-2::-1]):
            done, uses = "", False
            while not uses:
                initial, _, to, uses = next(c for c in _choices(symbol, state)
                                            if c[1] + (later if c[3] else now)[c[2]] == now[state])
                done, state = done + initial, to
            edits.append(done)
        return tuple(edits), state

    def repair(self, symbols: bytes) -> tuple[int, list[str], str]:
        """The least cost, the edits of each turn (added turns come before it) and those after the last turn."""
        first = len(symbols) % BLOCK
        blocks = [symbols[:first]] * (first > 0) + [symbols[i:i + BLOCK] for i in range(first, len(symbols), BLOCK)]
        after, cost, vector = [], 0, 0
        for block in reversed(blocks):
            after.append(vector)
            to, plus = self.rows[len(block)]
            number = 0
            for symbol in block:
                number = number * SYMBOLS + symbol
            cost += plus[number][vector]
            vector = to[number][vector]
        edits, state = [], BEGIN
        for block, vector_after in zip(blocks, reversed(after)):
            done, state = self.expand(tuple(block), vector_after, state)
            edits += done
        last = ""
        cost += int(self.vectors[vector][BEGIN])
        while state not in FINISHED:
            last, state = last + INSERT, NEXT[state]
        return cost, edits, last


@lru_cache(1)
def _tables() -> BlockTables:
    return BlockTables()


def _symbols(roles: array, digests: array) -> tuple[bytes, np.ndarray]:
    """Mark repeated turns as ones that must go; also returns which these are."""
    symbols = np.frombuffer(roles, np.uint8).copy()
    pairs = np.frombuffer(digests, np.int64).reshape(-1, 2)
    order = np.lexsort((np.arange(len(pairs)), pairs[:, 1], pairs[:, 0]))
    again = np.zeros(len(pairs), bool)
    again[order[1:]] = (pairs[order[1:]] == pairs[order[:-1]]).all(axis=1)
    again &= symbols != MUST_GO
    symbols[again] = MUST_GO
    return symbols.tobytes(), again


def repaired_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Find each conversation's cheapest repair to an optional system turn and then user and assistant in turn.

    Turns (conv_id, turn, role, text) are taken by number, missing numbers first; equal numbers by role and a hash of
    the text. A turn may be kept (no cost), given the role user or assistant (1) or deleted (2), and empty turns of
    these roles may be added (5). Blank turns and
    repeats of an earlier one must be deleted; a turn that breaks off, without . ! or ? at its end, costs 5 if it stays. Of
    several cheapest repairs the one with the ASCII-least initials counts. Nothing at all is also in order.

    Returns the given turns and added ones, those of a conversation together and in order: conv_id, turn, role, text,
    fault (blank, duplicate, truncated or null), edit (D, I, K or R), new_role and new_text (null if deleted), and
    cost (of the conversation). A null role or text counts as an empty one; turns with a null conv_id form one conversation; an empty
    table gives no rows; other columns are ignored.

    Each conversation is read twice from one sorted shuffle, first without its texts. A task keeps 17 bytes of each turn of
    one conversation and the edits found, never its texts.
    """
    ship_package(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.substring(role, 1, 1)
    symbol = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    cut_off = ~text.rlike(rf"[.!?]{SPACE}*\z")
    marked = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), MUST_GO).otherwise(symbol + F.when(cut_off, 4).otherwise(0)).alias("symbol"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("digest")).select(
        "*", *[F.conv(F.substring("digest", at, 15), 16, 10).cast("long").alias(name) for name, at in (("high", 1), ("low", 16))])
    both = marked.withColumn("copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "text", F.when(F.col("copy") == 1, F.col("text"))).select(
        "conv_id", "copy", "turn", "role", "text", F.col("symbol").cast("int").alias("symbol"), "high", "low")
    ordered = both.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), "copy", F.col("turn").asc_nulls_first(), "role", "high", "low")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, turn long, role string, text string, fault string, edit string, new_role string, "
              "new_text string, cost long")

    def run(batches):
        tables, current, state = _tables(), object(), BEGIN
        symbols, digests, edits = array("B"), array("q"), None
        types = None
        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 6, pa.int64()]
            out = []
            for conv_id, copy, turn, role, text, symbol, high, low in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current or not copy and edits is not None:
                    current, state, place, edits = conv_id, BEGIN, 0, None
                    symbols, digests = array("B"), array("q")
                if not copy:
                    symbols.append(symbol)
                    digests.extend((high, low))
                    continue
                if edits is None:
                    judged, again = _symbols(symbols, digests)
                    cost, edits, last = tables.repair(judged)
                fault = ("duplicate" if again[place] else "blank" if symbol == MUST_GO else "truncated" if symbol >= 4 else None)
                for edit in edits[place]:
                    if edit == INSERT:
                        state = NEXT[state]
                        out.append((conv_id, None, None, None, None, edit, ROLES[state], "", cost))
                        continue
                    new_role = None if edit == DELETE else role
                    if edit == KEEP:
                        state = _kept(symbol, state)
                    elif edit == REROLE:
                        state = NEXT[state]
                        new_role = ROLES[state]
                    out.append((conv_id, turn, role, text, fault, edit, new_role, None if edit == DELETE else text, cost))
                place += 1
                if place == len(edits):
                    for edit in last:
                        state = NEXT[state]
                        out.append((conv_id, None, None, None, None, edit, ROLES[state], "", cost))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*out)] or [()] * 9, types)],
                                             [part.split()[0] for part in schema.split(", ")])

    return ordered.mapInArrow(run, schema)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repaired_turns`, whose rows must still stand in its order.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated turns,
    illegal (neighbours that begin with other initials than su, ua or au), cost, audit (initials of all edits) and
    repaired_sha256 (of the lines role:text of the repaired conversation). Texts are hashed as they stream by.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    faults = ("blank", "duplicate", "truncated")
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def run(batches):
        current, open_, report, types = None, False, None, None

        def finished():
            low, high, distinct = report["turns"]
            return (current, high - low + 1 - distinct if distinct else 0, *(report[f] for f in faults), report["illegal"],
                    report["cost"], "".join(report["audit"]), report["hash"].hexdigest())

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 9, types)],
                                              [part.split()[0] for part in schema.split(", ")])

        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            out = []
            for conv_id, turn, role, _, fault, edit, new_role, new_text, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_ or conv_id != current:
                    if open_:
                        out.append(finished())
                    current, open_ = conv_id, True
                    report = {"turns": (0, 0, 0), "illegal": 0, "cost": cost, "audit": [], "hash": hashlib.sha256(),
                              "role": None, "lines": 0, **dict.fromkeys(faults, 0)}
                report["audit"].append(edit)
                if edit != INSERT:
                    if turn is not None:
                        low, high, distinct = report["turns"]
                        report["turns"] = (low, turn, distinct + (turn != high)) if distinct else (turn, turn, 1)
                    if fault:
                        report[fault] += 1
                    if report["role"] is not None and report["role"] + role[:1] not in ("su", "ua", "au"):
                        report["illegal"] += 1
                    report["role"] = role[:1]
                if edit != DELETE:
                    report["hash"].update(f"{chr(10) * (report['lines'] > 0)}{new_role}:{new_text}".encode())
                    report["lines"] += 1
            yield table(out)
        if open_:
            yield table([finished()])

    return repaired.mapInArrow(run, schema)
