"""Hard negatives: for pairs of like vectors, the most similar vectors of other kinds.

Similarity is the inner product, found exactly through cover trees.  One more component gives all
candidates of a tree the same norm; their order by inner product is then their order by angle,
which obeys the triangle inequality.  Each node of a tree knows the widest angle between its centre
and the vectors below it, so the angle between a query and the centre bounds all their inner
products from above and below.  A node whose vectors lie too far apart to be grouped is a leaf.

Candidates are packed into trees of bounded size and these written to shared storage.  Queries are
packed alike, and every block of queries meets every tree that has labels it asks for.  A task goes
down a tree level by level, leaves out nodes outside a query's window of scores or below its best
finds so far, and compares the vectors of the remaining leaves, best leaf first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comorbid.llm.common import stored

#: Bytes of the vectors in a tree, and most queries in a block.
TREE_BYTES, BLOCK_ROWS = 1 << 22, 1024
#: Nodes with fewer vectors are not split, nor those whose parts would have fewer than ``PART_ROWS`` on average.
LEAF_ROWS, PART_ROWS = 64, 8
#: Covers rounding in angles.
SLACK = 1e-6

_NUMBERS = ("id", "pair", "label", "low", "high")
_PACKED = "least long, most long, numbers binary, vectors binary, nodes binary"
_FOUND = "id long, pair long, found long, score long"


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Directions of the vectors once a further component has given all the same norm; that norm."""
    squares = (vectors ** 2).sum(axis=1)
    norm = max(squares.max(), 1.0) ** 0.5
    return np.column_stack([vectors, np.sqrt(np.maximum(norm ** 2 - squares, 0))]) / norm, norm


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts neighbours together, and nodes as rows of first and last vector, centre, first and last child, widest angle."""
    points, _ = _sphere(vectors)
    order, nodes, spans = np.arange(len(points)), [], [(0, len(points))]
    for first, last in spans:  # grows meanwhile
        part = order[first:last]
        angles, parts = _angles(points[part] @ points[part[0]]), []
        centre, wide, rest = part[0], angles.max(), part
        while last - first > LEAF_ROWS and wide > SLACK and len(rest) and len(parts) * PART_ROWS <= last - first:
            near = _angles(points[rest] @ points[rest[0]]) <= wide / 2
            near[0] = True
            parts.append(rest[near])
            rest = rest[~near]
        child = len(spans)
        if parts and not len(rest):
            order[first:last] = np.concatenate(parts)
            ends = first + np.cumsum([len(p) for p in parts])
            spans += zip([first, *ends[:-1]], ends)
        nodes.append((first, last, centre, child, len(spans), wide))
    nodes = np.array(nodes, float)
    nodes[:, 2] = np.argsort(order)[nodes[:, 2].astype(int)]
    return order, nodes


def _pack(rows: int, tree: bool) -> Callable:
    """Blocks of up to ``rows`` rows, each with a cover tree if asked for; repeated neighbours count once."""
    def packed(numbers: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        nodes = np.empty((0, 6))
        if tree:
            order, nodes = cover_tree(vectors)
            numbers, vectors = numbers[order], vectors[order]
        labels = numbers[:, _NUMBERS.index("label")]
        return pa.RecordBatch.from_pylist([{"least": labels.min(), "most": labels.max(), "numbers": numbers.tobytes(),
                                            "vectors": vectors.tobytes(), "nodes": nodes.tobytes()}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vectors = None
        for batch in batches:
            if not batch.num_rows:
                continue
            more = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in _NUMBERS])
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(more), -1)
            numbers, vectors = (more, flat) if numbers is None else (np.vstack([numbers, more]), np.vstack([vectors, flat]))
            fresh = np.append(True, (numbers[1:] != numbers[:-1]).any(axis=1))
            numbers, vectors = numbers[fresh], vectors[fresh]
            while len(numbers) > rows:
                yield packed(numbers[:rows], vectors[:rows])
                numbers, vectors = numbers[rows:], vectors[rows:]
        if numbers is not None:
            yield packed(numbers, vectors)
    return run


def _leaves(nodes: np.ndarray, vectors: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last vector of each leaf, best first, with the highest scores that queries can have there.

    These are minus infinity where no score from ``low`` to ``high`` is possible.
    """
    points, norm = _sphere(vectors)
    lengths = np.linalg.norm(queries, axis=1)
    directions = queries / np.maximum(lengths, 1e-300)[:, None]
    bounds, (first, last, centre, child, end) = (lengths * norm)[:, None], nodes[:, :5].astype(int).T
    level, found = np.array([0]), []
    while len(level):
        wide = nodes[level, 5] + SLACK
        middle = _angles(directions @ points[centre[level], :-1].T)
        top = bounds * np.cos(np.maximum(middle - wide, 0)) + 1
        bottom = bounds * np.cos(np.minimum(middle + wide, np.pi)) - 1
        top[(top < low[:, None]) | (bottom > high[:, None])] = -np.inf
        best = top.max(axis=0)
        found += [(best[i], first[n], last[n], top[:, i]) for i, n in enumerate(level) if child[n] == end[n] and best[i] > -np.inf]
        level = np.concatenate([np.arange(child[n], end[n]) for n in level[best > -np.inf]] or [level[:0]])
    for _, a, b, top in sorted(found, key=lambda leaf: -leaf[0]):
        yield a, b, top


class _Finds:
    """The ``k`` best candidates of each query in a block; ties go to the smaller id."""

    def __init__(self, numbers: np.ndarray, k: int) -> None:
        self.numbers, self.k = numbers, k
        self.rows = np.empty((0, 3), np.int64)  # query, id, score
        self.worst = np.full(len(numbers), -np.inf)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.vstack([self.rows, np.column_stack([queries, ids, scores])])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[place < self.k]
        full = rows[place == self.k - 1]
        self.worst[full[:, 0]] = full[:, 2]


def _search(width: int, same: bool, k: int) -> Callable:
    """Best candidates of each query among the trees that a task meets."""
    def unpack(numbers: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(numbers, np.int64).reshape(-1, len(_NUMBERS)), np.frombuffer(vectors).reshape(-1, width)

    def visit(finds: _Finds, queries: np.ndarray, numbers: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> None:
        own, _, label, low, high = finds.numbers.T
        for first, last, top in _leaves(nodes, vectors, queries, np.maximum(low, finds.worst), high):
            who = np.flatnonzero((top > -np.inf) & (top >= finds.worst))
            if not len(who):
                continue
            scores = queries[who] @ vectors[first:last].T
            ids, labels = numbers[first:last, 0], numbers[first:last, 2]
            fits = ((labels == label[who, None]) == same) & (ids != own[who, None])
            fits &= (scores >= np.maximum(low, finds.worst)[who, None]) & (scores <= high[who, None])
            if last - first > k:  # none below a query's k-th best here can be among its finds
                scores = np.where(fits, scores, -np.inf)
                fits &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
            query, place = np.nonzero(fits)
            finds.add(who[query], ids[place], scores[query, place].astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[bytes, _Finds] = {}
        for batch in batches:
            for row in batch.to_pylist():
                numbers, queries = unpack(row["q_numbers"], row["q_vectors"])
                finds = blocks.setdefault(row["q_numbers"], _Finds(numbers, k))
                visit(finds, queries, *unpack(row["numbers"], row["vectors"]), np.frombuffer(row["nodes"]).reshape(-1, 6))
        for finds in blocks.values():
            query, ids, scores = finds.rows.T
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (*finds.numbers[query, :2].T.copy(), ids.copy(), scores.copy()))), ["id", "pair", "found", "score"])
    return run


def _best(queries: DataFrame, trees: DataFrame, width: int, same: bool, k: int) -> DataFrame:
    """``(id, pair, found, score, rank)``: the best ``k`` candidates with the same label or another one."""
    blocks = stored(queries.select(*_NUMBERS, "vector").repartition("label").sortWithinPartitions("label", "id", "pair")
                    .mapInArrow(_pack(BLOCK_ROWS, tree=False), _PACKED), "negative-queries")
    blocks = blocks.select(*(F.col(c).alias(f"q_{c}") for c in ("least", "most", "numbers", "vectors")))
    asked = F.col("least").between(F.col("q_least"), F.col("q_most")) | F.col("q_least").between(F.col("least"), F.col("most"))
    if not same:
        asked = ~((F.col("least") == F.col("q_most")) & (F.col("most") == F.col("q_least")))
    met = blocks.join(trees, asked).select("q_numbers", "q_vectors", "numbers", "vectors", "nodes")
    order = Window.partitionBy("id", "pair").orderBy(F.desc("score"), "found")
    found = met.mapInArrow(_search(width, same, k), _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vector: Column, label: Column) -> Column:
    """True if there are a label and a vector, all of whose components are finite numbers."""
    return label.isNotNull() & vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each pair of an anchor and one of its positives.

    ``vectors`` has the integers ``id`` and ``label`` and ``vector``, an array of whole numbers;
    ``anchors`` tells which rows are anchors.  An anchor's positives are its ``positives`` nearest
    rows of the same label.  Its negatives for one of them are the ``negatives`` nearest rows of
    other labels whose score is no higher than the positive's, and no lower than ``least_percent``
    of it.  Scores are inner products, exact below 2**53; ties go to the smaller id.

    Rows without an id, a label or a finite vector take no part, and repeated rows count once.
    Shorter vectors count as if followed by zeros.  Other columns are ignored; an empty table gives
    no rows.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    rows = vectors.where(F.col("id").isNotNull() & usable(F.col("vector"), F.col("label")))
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padded = F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), width - F.size("vector")))
    none = F.lit(0).cast("long")
    rows = rows.select(F.col("id").cast("long").alias("id"), none.alias("pair"), F.col("label").cast("long").alias("label"),
                       none.alias("low"), none.alias("high"), padded.alias("vector"), anchors.alias("anchor"))
    trees = stored(rows.drop("anchor").repartitionByRange("label", "id").sortWithinPartitions("label", "id")
                   .mapInArrow(_pack(max(TREE_BYTES // (8 * width), 1), tree=True), _PACKED), "negative-trees")
    limit = F.lit(1 << 62)
    starts = rows.where("anchor").withColumns({"low": -limit, "high": limit})
    near = stored(_best(starts, trees, width, True, positives).select(
        "id", F.col("found").alias("pair"), F.col("score").alias("high")), "negative-positives")
    windows = near.where("high >= 0").withColumn("low", F.expr(f"(high * {least_percent} + 99) div 100"))
    pairs = rows.where("anchor").select("id", "label", "vector").join(windows, "id")
    found = _best(pairs, trees, width, False, negatives).join(near, ["id", "pair"])
    return found.select(F.col("id").alias("anchor_id"), F.col("pair").alias("positive_id"), "rank",
                        F.col("found").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
