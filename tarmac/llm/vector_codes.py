"""Compressing vectors to a few bytes: product quantisation with a cover-tree Lloyd iteration.

A vector's components become integers and are cut into parts; every part position has a
codebook, and a vector's code names the nearest entry of each. Lloyd's rounds that train
the codebooks don't compare every vector with every entry: each run of vectors keeps a
cover tree per part, in whose order the vectors lie, with their cumulative sums. Where the
triangle inequality shows that one entry is nearest to all of a subtree, the subtree is
assigned by its centre and its sums are taken as one difference. Only the others descend.

The trees are written once; a round reads them and returns one row per codebook entry and
task. Nothing else reaches Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components must lie below this, so that sums of squares are exact in double precision.
LARGEST = 1 << 20
#: Vectors of one tree.
RUN = 2048
#: Subtrees of so few vectors have no children.
LEAF = 8
TREE = "struct<order: array<int>, start: array<int>, end: array<int>, next: array<int>, radius: array<double>>"


class CoverTree:
    """Nodes over ``points[order]``: each covers ``start`` to ``end``, the first of which is its centre.

    Nodes are listed parent before child, and ``next`` is the first node after a node's own
    subtree. A node's children lie within half its radius of their centres, which are
    further apart than that.
    """

    def __init__(self, order: np.ndarray, start: np.ndarray, end: np.ndarray, following: np.ndarray, radius: np.ndarray):
        self.order, self.start, self.end, self.following, self.radius = order, start, end, following, radius

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        squares = (points * points).sum(1)
        apart = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)
        order, nodes, todo = [], [], [np.arange(len(points))]
        while todo:
            own = todo.pop()
            if isinstance(own, int):
                nodes[own][2] = len(nodes)
                continue
            reach = apart[own[0], own].max()
            nodes.append([len(order), len(order) + len(own), 0, np.sqrt(reach)])
            todo.append(len(nodes) - 1)
            if len(own) <= LEAF or reach == 0:
                order.extend(own)
                continue
            children = []
            while len(own):
                near = apart[own[0], own] <= reach / 4
                children.append(own[near])
                own = own[~near]
            todo.extend(reversed(children))
        start, end, following, radius = zip(*nodes)
        return cls(np.array(order), np.array(start), np.array(end), np.array(following), np.array(radius))

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, entry) of runs of ``points``, which lie in the tree's order: the entry nearest to each, ties to the lower."""
        starts, found = [], []
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            first, second, entry = _closest(points[self.start[nodes]], entries)
            # A little is added, as roots are rounded; what is in doubt descends.
            sure = (self.radius[nodes] == 0) | (np.sqrt(first) + 2 * self.radius[nodes] + 1e-6 * (1 + np.sqrt(second)) < np.sqrt(second))
            starts.append(self.start[nodes[sure]])
            found.append(entry[sure])
            nodes = nodes[~sure]
            leaf = self.following[nodes] == nodes + 1
            alone = _ranges(self.start[nodes[leaf]], self.end[nodes[leaf]])
            starts.append(alone)
            found.append(_closest(points[alone], entries)[2])
            nodes = self._children(nodes[~leaf])
        starts, found = np.concatenate(starts), np.concatenate(found)
        order = np.argsort(starts)
        return starts[order], found[order]

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        children, stop, now = [], self.following[nodes], nodes + 1
        while len(now):
            children.append(now)
            now = self.following[now]
            now, stop = now[now < stop], stop[now < stop]
        return np.concatenate([np.zeros(0, np.int64), *children])


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _closest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared distances to the nearest and the second nearest entry, and the nearest one's number."""
    apart = (points * points).sum(1)[:, None] + (entries * entries).sum(1) - 2 * points @ entries.T
    entry = apart.argmin(1) if len(points) else np.zeros(0, np.int64)
    rows = np.arange(len(points))
    first = apart[rows, entry]
    apart[rows, entry] = np.inf
    return first, apart.min(1, initial=np.inf), entry


def _runs(vectors: DataFrame, parts: int, label_type: str) -> DataFrame:
    """Runs of vectors with their trees, one row each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), RUN):
                some = batch.slice(first, RUN)
                points = some.column(2).flatten().to_numpy().reshape(len(some), -1).astype(float)
                trees = [CoverTree.of(part) for part in np.split(points, parts, axis=1)]
                columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (some.column(0), some.column(1), some.column(2).flatten())]
                rows = [{"order": t.order, "start": t.start, "end": t.end, "next": t.following, "radius": t.radius} for t in trees]
                kind = pa.list_(pa.struct([(k, pa.list_(pa.int32())) for k in ("order", "start", "end", "next")] + [("radius", pa.list_(pa.float64()))]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array([rows], kind)], names=["ids", "labels", "components", "trees"])

    return vectors.mapInArrow(read, f"ids array<bigint>, labels array<{label_type}>, components array<int>, trees array<{TREE}>")


def _read_run(row: int, batch: pa.RecordBatch) -> tuple[np.ndarray, list[CoverTree]]:
    """The vectors of a stored run and their trees."""
    points = batch.column("components")[row].values.to_numpy().astype(float).reshape(len(batch.column("ids")[row]), -1)
    return points, [CoverTree(*(tree[k].values.to_numpy() for k in ("order", "start", "end", "next", "radius"))) for tree in batch.column("trees")[row]]


def _round(runs: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry's vectors' mean, rounded down; entries without vectors stay."""
    parts, size, width = codebooks.shape

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                points, trees = _read_run(row, batch)
                for part, (own, tree) in enumerate(zip(np.split(points, parts, axis=1), trees)):
                    own = own[tree.order]
                    start, entry = tree.nearest(own, codebooks[part])
                    cumulative = np.vstack([np.zeros((1, width), np.int64), np.cumsum(own.astype(np.int64), axis=0)])
                    end = np.append(start[1:], len(own))
                    np.add.at(sums[part], entry, cumulative[end] - cumulative[start])
                    np.add.at(counts[part], entry, end - start)
        part, entry = np.nonzero(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * width), pa.array(sums[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], names=["part", "entry", "n", "sums"])

    found = runs.mapInArrow(read, "part bigint, entry bigint, n bigint, sums array<bigint>")
    found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    after = codebooks.copy()
    for x in found.collect():
        after[x.part, x.entry] = np.array(x.sums) // x.n
    return after


def _codes(runs: DataFrame, codebooks: np.ndarray, label_type: str) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""
    parts = len(codebooks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                points, trees = _read_run(row, batch)
                codes, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points))
                for part, (own, tree) in enumerate(zip(np.split(points, parts, axis=1), trees)):
                    start, entry = tree.nearest(own[tree.order], codebooks[part])
                    codes[tree.order, part] = np.repeat(entry, np.diff(np.append(start, len(own))))
                    error += ((own - codebooks[part][codes[:, part]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, batch.column("labels")[row].values, pa.array([x.tobytes().hex() for x in codes], pa.string()), pa.array(error.astype(np.int64))],
                    names=["vec_id", "label", "code", "error"])

    return runs.mapInArrow(read, f"vec_id bigint, label {label_type}, code string, error bigint")


def train_codebooks(vectors: DataFrame, runs: DataFrame, parts: int, size: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) that begin as the ``size`` vectors of the smallest ids."""
    first = vectors.orderBy("vec_id", "components").limit(size).collect()
    codebooks = np.stack(np.split(np.array([x.components for x in first], float), parts, axis=1))
    for _ in range(rounds):
        codebooks = _round(runs, codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """One row per vector: ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``code`` has two hex digits per part, the number of the nearest codebook entry; ties
    go to the lower number. ``error`` is the squared distance to the entries, in scaled
    integers, ``label_error`` its sum over all vectors of the same label (nulls together),
    and ``codebooks_sha256`` that of all entries' components joined by commas.

    Left out are vectors that are null or empty, have a null or non-finite component or
    one of 1024 or more, or another length than the vector of the smallest id. Rows that
    repeat are all coded; other columns are ignored. An empty table gives an empty result.
    The vectors' length must be a multiple of ``parts``, and ``size`` at most 256.
    """
    label_type = vectors.schema[label_column].dataType.simpleString()
    x = F.col(vector_column)
    usable = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < LARGEST // SCALE)) & (F.size(x) > 0)
    vectors = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).cast("bigint").alias("vec_id"), F.col(label_column).alias("label"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int")).alias("components"))
    first = vectors.orderBy("vec_id", "components").select(F.size("components")).first()
    if first is None:
        return vectors.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")), F.lit("").alias("codebooks_sha256"))
    if first[0] % parts or not 0 < size <= 256:
        raise ValueError(f"vectors of {first[0]} components and {size} entries can't be coded in {parts} bytes")
    vectors = vectors.where(F.size("components") == first[0])
    runs = stored(_runs(vectors, parts, label_type), "vector-trees")
    codebooks = train_codebooks(vectors, runs, parts, size, rounds)
    digest = hashlib.sha256(",".join(str(int(c)) for c in codebooks.ravel()).encode()).hexdigest()
    coded = stored(_codes(runs, codebooks, label_type), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
