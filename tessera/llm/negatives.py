"""Hard negatives from embeddings: rows of another label that are nearly as close as those of the same one.

The rows are indexed by a multiway hyperplane tree.  A node has some rows as
split points, each row belongs to the nearest of them, and every split point
stores the range of its distances to the rows below each sibling.  A search for
scores in a window asks for an annulus of distances around the anchor.  By the
triangle inequality, a sibling whose ranges cannot meet any wanted annulus is
passed over.  Leaves that remain are compared exactly, so the result never
depends on the tree.

Only split points and ranges reach the driver; rows stay in blocks of whole
leaves, or parts of a leaf that is large, one task's worth each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage, ship_package

SPLITS = 16
MAX_DEPTH = 3
LEAF_ROWS = 2048
#: Bytes of vectors that a task holds at once.
BLOCK_BYTES = 16 << 20
#: Rows that split points are drawn from, and the bytes they may take on the driver.
SAMPLE_ROWS = 4096
SAMPLE_BYTES = 32 << 20

_VECTOR = "vec_id long, label long, embedding array<double>"
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def _matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as whole numbers, one a row; short ones are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Split points of all inner nodes, and what their subtrees hold.

    Node 0 is the root.  ``children`` names a node for each split point, or,
    as ``-1 - leaf``, a leaf.  ``low`` and ``high`` hold, for nodes, split
    points and siblings, the range of distances from the point to the
    sibling's rows; ``norms`` the range of their squared lengths.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.splits: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        if self._grow(sample, depth) < 0:
            self.splits, self.children = [sample[:1] if len(sample) else np.zeros((1, sample.shape[1]))], [[-1]]
        shape = (len(self.splits), SPLITS, SPLITS)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.norms = np.stack([np.full(shape[:2], np.inf), np.full(shape[:2], -np.inf)])
        self.sizes = np.zeros(self.leaves, np.int64)

    def _grow(self, points: np.ndarray, depth: int) -> int:
        """Add the subtree over ``points``; returns its node, or ``-1 - leaf``."""
        chosen = self._far_apart(points) if depth else []
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.splits)
        self.splits.append(points[chosen])
        self.children.append([])
        nearest = _distances(points, points[chosen]).argmin(axis=1)
        self.children[node] = [self._grow(points[nearest == k], depth - 1) for k in range(len(chosen))]
        return node

    @staticmethod
    def _far_apart(points: np.ndarray) -> list[int]:
        """Up to ``SPLITS`` different points, each as far as possible from those before it."""
        if not len(points):
            return []
        chosen, away = [0], _distances(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and away.max() > 1e-3:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _distances(points, points[chosen[-1:]])[:, 0])
        return chosen

    def place(self, x: np.ndarray, measure: bool = False) -> np.ndarray:
        """The leaf of each row; with ``measure``, the stored ranges grow to cover the rows."""
        leaf, pending = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while pending:
            node, rows = pending.pop()
            away = _distances(x[rows], self.splits[node])
            nearest = away.argmin(axis=1)
            for k, child in enumerate(self.children[node]):
                mine = nearest == k
                if not mine.any():
                    continue
                if measure:
                    points, norms = len(self.splits[node]), (x[rows[mine]] ** 2).sum(axis=1)
                    self.low[node, :points, k] = np.minimum(self.low[node, :points, k], away[mine].min(axis=0))
                    self.high[node, :points, k] = np.maximum(self.high[node, :points, k], away[mine].max(axis=0))
                    self.norms[0, node, k] = min(self.norms[0, node, k], norms.min())
                    self.norms[1, node, k] = max(self.norms[1, node, k], norms.max())
                if child < 0:
                    leaf[rows[mine]] = -1 - child
                else:
                    pending.append((child, rows[mine]))
        if measure:
            self.sizes += np.bincount(leaf, minlength=self.leaves)
        return leaf

    def score_ranges(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each row of ``x`` can have with the rows of each leaf."""
        least, most = np.full((2, len(x), self.leaves), np.nan)
        own, pending = (x * x).sum(axis=1), [(0, np.zeros(len(x)), np.full(len(x), np.inf))]
        while pending:
            node, near, far = pending.pop()
            points = len(self.splits[node])
            away = _distances(x, self.splits[node])
            for k, child in enumerate(self.children[node]):
                low, high = self.low[node, :points, k], self.high[node, :points, k]
                if low[0] > high[0]:  # no rows there
                    continue
                closer = np.maximum(near, np.maximum(low - away, away - high).max(axis=1))
                farther = np.minimum(far, (away + high).min(axis=1))
                if child >= 0:
                    pending.append((child, closer, farther))
                else:
                    least[:, -1 - child] = (own + self.norms[0, node, k] - farther**2) / 2
                    most[:, -1 - child] = (own + self.norms[1, node, k] - closer**2) / 2
        slack = 1e-6 * (1 + np.abs(most))  # distances are rounded
        return least - slack, most + slack


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, ties to smaller ids."""
    count, size = scores.shape
    floor = np.full(count, -np.inf, scores.dtype)
    if size > k:
        # The k-th highest of the maxima of k or more parts is no higher than the k-th highest score.
        parts = size // 32 if size >= 64 * k else size
        tops = scores[:, : size // parts * parts].reshape(count, parts, -1).max(axis=2)
        floor = np.partition(tops, parts - k, axis=1)[:, parts - k]
    row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


class _Search:
    """What tasks need to send rows and anchors to blocks, and to compare them there."""

    def __init__(self, tree: HyperplaneTree, sample, width: int, scale: float, window: tuple[int, int]) -> None:
        self.tree, self.width, self.scale, self.window = tree, width, scale, window
        self.sample_ids, self.sample_labels, self.sample = sample
        rows = max(LEAF_ROWS, BLOCK_BYTES // (4 * max(1, width)))
        self.parts = np.maximum(1, -(-tree.sizes // rows))
        self.block, held, block = np.zeros(tree.leaves, np.int64), 0, 0
        for leaf, size in enumerate(tree.sizes):
            if held and held + size > rows:
                block, held = block + 1, 0
            self.block[leaf] = block
            if self.parts[leaf] > 1:  # a large leaf has blocks of its own
                block, held = block + int(self.parts[leaf]), 0
            else:
                held += size
        self.blocks = block + 1

    def bounds(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of a negative for each score of a positive."""
        low, high = self.window
        return -(-low * scores // 100), high * scores // 100

    def place_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = self.tree.place(_matrix(batch.column("embedding"), self.width, self.scale))
            ids = batch.column("vec_id").to_numpy()
            block = self.block[leaf] + ids % self.parts[leaf]
            yield self._rows(block, batch, pa.array([[k] for k in leaf.tolist()], pa.list_(pa.int32())), None)

    @staticmethod
    def _rows(block: np.ndarray, batch, leaves: pa.Array, positives) -> pa.RecordBatch:
        kind = 0 if positives is None else 1
        positives = pa.nulls(len(batch), pa.list_(pa.int64())) if positives is None else positives
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array(block, pa.int32()), "kind": pa.array(np.full(len(block), kind), pa.int32()), "leaves": leaves,
                "vec_id": batch.column("vec_id"), "label": batch.column("label"), "embedding": batch.column("embedding"), "positives": positives,
            }
        )

    def route_anchors(self, batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
        """A copy of each anchor for every block with a leaf that may hold one of its ``count`` best rows."""
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                x = _matrix(batch.column("embedding"), self.width, self.scale)
                least, most = self.tree.score_ranges(x)
                scores, wanted = x @ self.sample.T, np.zeros(least.shape, bool)
                same = batch.column("label").to_numpy()[:, None] == self.sample_labels
                same_row = batch.column("vec_id").to_numpy()[:, None] == self.sample_ids
                for k, positives in enumerate(batch.column("positives").to_pylist()):
                    known = scores[k][same[k] & ~same_row[k]] if not positives else scores[k][~same[k]]
                    for low, high in [(-np.inf, np.inf)] if not positives else zip(*self.bounds(np.array(positives[1::2]))):
                        # The sample's best rows are rows of the table: worse ones need not be looked for.
                        inside = known[(known >= low) & (known <= high)]
                        if len(inside) >= count:
                            low = np.partition(inside, -count)[-count]
                        wanted[k] |= (most[k] >= low) & (least[k] <= high) & (low <= high)
                rows, blocks, leaves = [], [], []
                for k in range(len(x)):
                    places: dict[int, list[int]] = {}
                    for leaf in np.flatnonzero(wanted[k]).tolist():
                        for part in range(self.parts[leaf]):
                            places.setdefault(int(self.block[leaf]) + part, []).append(leaf)
                    rows += [k] * len(places)
                    blocks += places.keys()
                    leaves += places.values()
                copies = batch.take(pa.array(rows, pa.int64()))
                yield self._rows(np.array(blocks, np.int64), copies, pa.array(leaves, pa.list_(pa.int32())), copies.column("positives"))

    def compare(self, batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
        """Best rows of each block for the anchors sent there; a block's rows come before its anchors."""
        held, block = None, None
        for batch in batches:
            blocks, kinds = (batch.column(c).to_numpy() for c in ("block", "kind"))
            edges = np.flatnonzero(np.diff(blocks * 2 + kinds, prepend=-1, append=-1))
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = batch.slice(start, stop - start)
                if blocks[start] != block:
                    held, block = [], blocks[start]
                if not kinds[start]:
                    held.append(part)
                    continue
                if isinstance(held, list):
                    held = self._leaves(held)
                for first in range(0, part.num_rows, 64):
                    yield self._compare(part.slice(first, 64), held, count)

    def _leaves(self, parts: list[pa.RecordBatch]) -> dict[int, tuple]:
        """Ids, labels and vectors of each leaf of a block."""
        if not parts:
            return {}
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        leaf = rows.column("leaves").flatten().to_numpy()
        x = _matrix(rows.column("embedding"), self.width, self.scale)
        columns = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), self._compact(x)
        return {int(k): tuple(c[leaf == k] for c in columns) for k in np.unique(leaf)}

    @staticmethod
    def _compact(x: np.ndarray) -> np.ndarray:
        """Single precision where it keeps all inner products of whole numbers exact."""
        return x.astype(np.float32) if (x * x).sum(axis=1).max(initial=0) <= 1 << 24 else x

    def _compare(self, anchors: pa.RecordBatch, held: dict[int, tuple], count: int) -> pa.RecordBatch:
        x = self._compact(_matrix(anchors.column("embedding"), self.width, self.scale))
        own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        positives = anchors.column("positives").to_pylist()
        asked = anchors.column("leaves").to_pylist()
        found = [np.zeros((5, 0), np.int64)]
        for leaf, (ids, labels, vectors) in held.items():
            rows = np.array([k for k, leaves in enumerate(asked) if leaf in leaves], np.int64)
            if not len(rows):
                continue
            scores, same = x[rows] @ vectors.T, own_labels[rows, None] == labels
            if not positives[rows[0]]:
                scores = np.where(same & (own_ids[rows, None] != ids), scores, -np.inf)
                row, column = _best(scores, ids, count)
                nothing = np.zeros(len(row), np.int64)
                found.append(np.stack([own_ids[rows[row]], nothing, nothing, ids[column], scores[row, column].astype(np.int64)]))
                continue
            scores = np.where(same, -np.inf, scores)
            for slot in range(max(len(positives[k]) for k in rows) // 2):
                some = np.array([i for i, k in enumerate(rows) if len(positives[k]) > 2 * slot])
                pairs = np.array([positives[k][2 * slot : 2 * slot + 2] for k in rows[some]])
                low, high = self.bounds(pairs[:, 1])
                inside = scores[some]
                row, column = _best(np.where(inside <= high[:, None], inside, -np.inf), ids, count)
                keep = inside[row, column] >= low[row]
                row, column = row[keep], column[keep]
                found.append(np.stack([own_ids[rows[some[row]]], *pairs[row].T, ids[column], inside[row, column].astype(np.int64)]))
        merged = np.concatenate(found, axis=1)
        merged = merged[:, np.lexsort((merged[3], -merged[4], merged[2], merged[1], merged[0]))]
        fresh = np.flatnonzero(np.diff(merged[:3], prepend=-1).any(axis=0))  # where the next anchor or positive begins
        place = np.arange(merged.shape[1])
        merged = merged[:, place - fresh[np.searchsorted(fresh, place, side="right") - 1] < count] if len(place) else merged
        names = [part.split()[0] for part in _FOUND.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in merged], names)


def _index(rows: DataFrame, scale: float, window: tuple[int, int]) -> _Search:
    """A tree over a sample of rows, with the distance ranges of all of them."""
    size, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 0
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(SAMPLE_ROWS, max(SPLITS, SAMPLE_BYTES // (8 * max(1, width))))).toArrow()
    sample = drawn.combine_chunks()
    vectors = _matrix(pa.chunked_array(sample.column("embedding")).combine_chunks() if sample.num_rows else pa.array([], pa.list_(pa.float64())), width, scale)
    depth = min(MAX_DEPTH, int(np.ceil(np.log(max(1, size / LEAF_ROWS)) / np.log(SPLITS))))
    tree = HyperplaneTree(vectors, depth)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(_matrix(batch.column("embedding"), width, scale), measure=True)
        node, child = np.nonzero(tree.norms[0] <= tree.norms[1])
        leaf = np.array([max(-1, -1 - tree.children[n][c]) for n, c in zip(node, child)], np.int64)
        yield pa.RecordBatch.from_pydict(
            {
                "node": pa.array(node, pa.int32()), "child": pa.array(child, pa.int32()),
                "low": pa.array(tree.low[node, :, child].tolist(), pa.list_(pa.float64())), "high": pa.array(tree.high[node, :, child].tolist(), pa.list_(pa.float64())),
                "short": pa.array(tree.norms[0, node, child]), "long": pa.array(tree.norms[1, node, child]),
                "size": pa.array(np.where(leaf < 0, 0, tree.sizes[leaf])),
            }
        )

    parts = rows.select("embedding").mapInArrow(measure, "node int, child int, low array<double>, high array<double>, short double, long double, size long")
    merged = parts.groupBy("node", "child").agg(
        F.array(*[F.min(F.col("low")[k]) for k in range(SPLITS)]).alias("low"),
        F.array(*[F.max(F.col("high")[k]) for k in range(SPLITS)]).alias("high"),
        F.min("short").alias("short"), F.max("long").alias("long"), F.sum("size").alias("size"),
    )
    for row in merged.collect():  # at most SPLITS rows a node
        tree.low[row.node, :, row.child], tree.high[row.node, :, row.child] = row.low, row.high
        tree.norms[:, row.node, row.child] = row.short, row.long
        if (child := tree.children[row.node][row.child]) < 0:
            tree.sizes[-1 - child] = row["size"]
    known = sample.column("vec_id").to_numpy(), sample.column("label").to_numpy(), vectors
    return _Search(tree, known, width, scale, window)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0
) -> DataFrame:
    """For the rows that ``anchor`` marks, rows of other labels that score nearly as high as their own label's best.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components are
    multiplied by ``scale`` and rounded down; a score is the inner product of
    two such vectors, exact while it stays below 2**53.  An anchor's positives
    are its ``positives`` highest other rows of the same label.  For each, the
    result lists the ``negatives`` highest rows of other labels whose score lies
    between the ``window`` percentages of the positive's.  Ties go to smaller ids.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part.  Missing components of shorter vectors count as zero.  Rows
    that repeat a ``vec_id`` are each found, but as an anchor the id counts once,
    with its greatest label and vector, and never finds itself; equal rows take
    their places among the positives but are listed once.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(anchor, F.lit(False)).alias("asks"))
    search = _index(rows, scale, window)
    best = F.max(F.struct("label", "embedding")).alias("row")
    anchors = cut_lineage(rows.where("asks").groupBy("vec_id").agg(best).select("vec_id", "row.*"))
    kind = rows.schema["embedding"].dataType.simpleString()
    sent = f"block int, kind int, leaves array<int>, vec_id long, label long, embedding {kind}, positives array<long>"
    placed = rows.select("vec_id", "label", "embedding").mapInArrow(search.place_rows, sent)

    def look(queries: DataFrame, count: int) -> DataFrame:
        routed = queries.mapInArrow(lambda batches: search.route_anchors(batches, count), sent)
        blocks = placed.unionByName(routed).repartition(search.blocks, "block").sortWithinPartitions("block", "kind")
        found = blocks.mapInArrow(lambda batches: search.compare(batches, count), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("found_score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    first = look(anchors.withColumn("positives", F.lit(None).cast("array<long>")), positives)
    pairs = F.flatten(F.collect_set(F.array("found_id", "found_score"))).alias("positives")
    known = cut_lineage(first.groupBy(F.col("anchor_id").alias("vec_id")).agg(pairs))
    return look(anchors.join(known, "vec_id"), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score")
    )
