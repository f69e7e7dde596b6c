"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.shared import components, settle
from quietude.session import ship_package

LEADING = 6  # principal dimensions that make the grid
SAMPLE = 10_000  # vectors from which the dimensions are learnt
INTERVAL = 8192  # vectors that travel together
LEAF = 256  # vectors compared at once


def leading_dimensions(vectors: np.ndarray, count: int = LEADING) -> np.ndarray:
    """Orthonormal directions of the greatest variance; distances along them never exceed the true ones."""
    if not len(vectors):
        return np.zeros((0, 0))
    _, directions = np.linalg.eigh(np.cov(vectors.T, bias=True).reshape(vectors.shape[1], -1))
    return directions[:, ::-1][:, :count]


def boxes_apart(low: np.ndarray, high: np.ndarray, a: int, b: int, radius: float) -> bool:
    """Whether no vector of box a can lie within the radius of one in box b."""
    gap = np.maximum(0, np.maximum(low[a] - high[b], low[b] - high[a]))
    return float(gap @ gap) > radius * radius


def join_intervals(a: np.ndarray, b: np.ndarray, grid_a: np.ndarray, grid_b: np.ndarray, cosine: float, same: bool):
    """Recursively halve two intervals of the grid order and yield (start_a, start_b, matches) for what is left.

    Unit vectors in a and b; grid_a and grid_b are their leading coordinates. Parts whose boxes lie
    too far apart are skipped. If both are the same interval, each pair of parts is visited once.
    """
    radius = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    stack = [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 == a1 or b0 == b1 or same and b1 <= a0:
            continue
        low = np.stack([grid_a[a0:a1].min(0), grid_b[b0:b1].min(0)])
        high = np.stack([grid_a[a0:a1].max(0), grid_b[b0:b1].max(0)])
        if boxes_apart(low, high, 0, 1, radius):
            continue
        if max(a1 - a0, b1 - b0) <= LEAF:
            yield a0, b0, a[a0:a1] @ b[b0:b1].T >= cosine
            continue
        am, bm = ((a0 + a1) // 2, (b0 + b1) // 2)
        stack += [(a0, am, b0, bm), (a0, am, bm, b1), (am, a1, b0, bm), (am, a1, bm, b1)]


def count_links(vectors, grids, weights, cosine: float):
    """Links of one interval with itself or of two with each other.

    Takes one or two arrays each; returns, for all vectors in turn, the summed weight of the others that
    each is linked to, and pairs of positions that connect all that are linked.
    """
    same, first = len(vectors) == 1, len(vectors[0])
    total = sum(map(len, vectors))
    links, root, joined = np.zeros(total, np.int64), np.arange(total), []
    base = 0 if same else first
    for a0, b0, near in join_intervals(vectors[0], vectors[-1], grids[0], grids[-1], cosine, same):
        if same and a0 == b0:
            np.fill_diagonal(near, False)
        rows, columns = near.any(1), near.any(0)
        if not rows.any():
            continue
        at_a, at_b = a0 + np.arange(near.shape[0]), base + b0 + np.arange(near.shape[1])
        links[at_a] += near @ weights[-1][b0:b0 + near.shape[1]]
        if not same or a0 != b0:
            links[at_b] += weights[0][a0:a0 + near.shape[0]] @ near
        for i in np.flatnonzero(rows):
            found = at_b[near[i]]
            others = np.setdiff1d(root[found], root[at_a[i]])
            for other in others:
                joined.append((at_a[i], found[root[found] == other][0]))
            if len(others):
                root[np.isin(root, others)] = root[at_a[i]]
    return links, joined


def linked_vectors(spark: SparkSession, table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least `cosine`.

    Equal vectors are joined first and compared once. The others are sorted by the cells of a grid, as
    wide as the largest distance of linked vectors, on their leading principal dimensions. The sequence is cut
    into intervals; those whose boxes may hold linked vectors meet in a task, which halves them further.
    Only links that connect something and link counts leave a task, so a large group of near copies gives
    no list of all its pairs. The driver sees the boxes of the intervals, one for INTERVAL vectors.

    table needs vec_id and embedding. Returns vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach, itself included) and kept (whether it is that one).
    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, and
    vectors of different lengths do not link; repeated rows count as vectors of their own; an empty table gives
    an empty result. Other columns are ignored.
    """
    ship_package(spark)
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))
    rows = settle(spark, table.select("vec_id", "embedding", usable.alias("usable")).withColumn(
        "key", F.when(F.col("usable"), F.xxhash64("embedding"))), "vectors")
    distinct = settle(spark, rows.where("usable").groupBy("key", "embedding").agg(
        F.count(F.lit(1)).alias("copies")).withColumn("node", F.monotonically_increasing_id()), "vectors-distinct")
    kinds = [r["n"] for r in distinct.select(F.size("embedding").alias("n")).distinct().collect()]
    found = [_join(spark, distinct.where(F.size("embedding") == n), cosine) for n in sorted(kinds)]
    linked = distinct.select("key", "embedding", "node", "copies")
    if found:
        counts, links = found[0]
        for more in found[1:]:
            counts, links = counts.union(more[0]), links.union(more[1])
        total = counts.groupBy("node").agg(F.sum("links").alias("links"))
        roots = components(spark, links)
        linked = linked.join(total, "node", "left").join(roots, "node", "left")
    else:
        linked = linked.withColumn("links", F.lit(0)).withColumn("root", F.col("node"))
    linked = linked.select("key", "embedding", F.coalesce("root", "node").alias("root"), (
        F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = rows.where("usable").join(linked, ["key", "embedding"]).select("vec_id", "n_links", "root")
    lowest = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    out = known.join(lowest, "root").select("vec_id", "n_links", "component_id").union(
        rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _join(spark: SparkSession, distinct: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """(node, links) and links (a, b) among distinct vectors of one length."""
    rows = distinct.count()
    share = min(1.0, SAMPLE / max(1, rows))
    sample = distinct.where(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000).select("embedding").limit(2 * SAMPLE).toPandas()
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    directions = leading_dimensions(unit(np.array(sample["embedding"].tolist(), np.float64)) if len(sample) else np.zeros((0, 0)))
    if not directions.size:
        size = distinct.select(F.size("embedding")).first()[0]
        directions = np.eye(size)[:, :LEADING]
    width = max(1e-6, np.sqrt(max(0.0, 2 - 2 * cosine)))

    def matrix(column) -> np.ndarray:
        return unit(np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1))

    def place(batches):
        for batch in batches:
            grid = matrix(batch.column(2)) @ directions if len(batch) else np.zeros((0, 1))
            cells = np.floor(grid / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                             ["node", "copies", "embedding", "cell"])

    element = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        place, f"node long, copies long, embedding {element}, cell array<int>")
    # equal widths of the order: as many ranges as intervals
    ordered = placed.repartitionByRange(max(1, -(-rows // INTERVAL)), "cell", "node").sortWithinPartitions("cell", "node")

    def cut(batches):
        waiting: list[pa.RecordBatch] = []

        def interval(table: pa.Table):
            vectors = matrix(table["embedding"].combine_chunks())
            grid = vectors @ directions
            return pa.RecordBatch.from_arrays([
                pa.array([table["node"][0].as_py()]), pa.array([grid.min(0).tolist()], pa.list_(pa.float64())),
                pa.array([grid.max(0).tolist()], pa.list_(pa.float64())),
                pa.array([table["node"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                pa.array([table["copies"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                pa.array([vectors.tobytes()], pa.binary())], ["interval", "low", "high", "nodes", "copies", "vectors"])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= INTERVAL:
                table = pa.Table.from_batches(waiting)
                yield interval(table.slice(0, INTERVAL))
                waiting = table.slice(INTERVAL).to_batches()
        if sum(map(len, waiting)):
            table = pa.Table.from_batches(waiting)
            for first in range(0, len(table), INTERVAL):
                yield interval(table.slice(first, INTERVAL))

    intervals = settle(spark, ordered.mapInArrow(
        cut, "interval long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"),
        "vector-intervals")
    boxes = intervals.select("interval", "low", "high").orderBy("interval").collect()
    names = [b["interval"] for b in boxes]
    position = {name: i for i, name in enumerate(names)}
    low, high = (np.array([b[k] for b in boxes]) for k in ("low", "high"))

    def partners(batches):
        for batch in batches:
            pairs = [(names[i], names[j]) for i in map(position.get, batch.column(0).to_pylist())
                     for j in range(i, len(names)) if not boxes_apart(low, high, i, j, width + 1e-9)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["one", "two"])

    pairs = intervals.select("interval").mapInArrow(partners, "one long, two long").repartition("one", "two")
    sides = [intervals.select(F.col("interval").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in
                                                              ("nodes", "copies", "vectors")]) for side in ("one", "two")]

    def compare(batches):
        for batch in batches:
            for row in range(len(batch)):
                one, two, *data = (batch.column(i)[row].as_py() for i in range(8))
                halves = [data[:3]] if one == two else [data[:3], data[3:]]
                nodes = np.concatenate([np.frombuffer(h[0], "<i8") for h in halves])
                copies = [np.frombuffer(h[1], "<i8") for h in halves]
                vectors = [np.frombuffer(h[2]).reshape(len(c), -1) for h, c in zip(halves, copies)]
                links, joined = count_links(vectors, [v @ directions for v in vectors], copies, cosine)
                some = np.flatnonzero(links)
                pairs = nodes[np.array(joined, np.int64).reshape(-1, 2)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([nodes[some], pairs[:, 0]])),
                    pa.array(np.concatenate([links[some], pairs[:, 1]])),
                    pa.array(np.arange(len(some) + len(pairs)) >= len(some))], ["node", "value", "is_link"])

    results = settle(spark, pairs.join(sides[0], "one").join(sides[1], "two").select(
        "one", "two", "nodes_one", "copies_one", "vectors_one", "nodes_two", "copies_two", "vectors_two").mapInArrow(
        compare, "node long, value long, is_link boolean"), "vector-links")
    return (results.where("not is_link").select("node", F.col("value").alias("links")),
            results.where("is_link").select(F.col("node").alias("a"), F.col("value").alias("b")))
