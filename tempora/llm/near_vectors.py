"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance threshold. Vectors are
dealt to the nodes of a tree's top level, as far as the nodes' covering radii
allow a link. Below a node, cover trees with halving radii are built inside
the tasks and walked in pairs: two nodes whose centres are further apart than
both radii and the threshold together hold no link and are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tempora.llm.components import connected_components
from tempora.llm.lineage import cut
from tempora.llm.vectors import is_finite, matrix

# Different vectors of a label that one top-level node, or one side of a task, should hold.
NODE_ROWS = 8192
LEAF_ROWS = 16
EDGES_AT_A_TIME = 2_000_000
SLACK = 1e-9  # keeps rounding from pruning a pair on the boundary


@dataclass
class Node:
    """Rows ``start`` to ``stop`` of a tree's order, all within ``radius`` of the first."""

    start: int
    stop: int
    radius: float
    children: list[Node]


class CoverTree:
    """Nested nodes over unit vectors, each level's radii at most half of the one above."""

    def __init__(self, points: np.ndarray):
        self.order: list[np.ndarray] = []
        self.filled = 0
        self.points = points
        self.root = self._node(np.arange(len(points)), self._distances(points, 0))
        self.order_of_rows = np.concatenate(self.order)
        self.points = points[self.order_of_rows]

    @staticmethod
    def _distances(points: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (points @ points[centre])))

    def _node(self, rows: np.ndarray, far: np.ndarray) -> Node:
        """Node over ``rows`` around the first of them; ``far`` holds the distances to it."""
        start, radius = self.filled, float(far.max(initial=0))
        if len(rows) <= LEAF_ROWS or radius < 1e-6:
            self.order.append(rows)
            self.filled += len(rows)
            return Node(start, self.filled, radius, [])
        children = []
        near = far <= radius / 2
        children.append(self._node(rows[near], far[near]))
        rows = rows[~near]
        while len(rows):
            far = self._distances(self.points[rows], 0)
            far[0] = 0
            near = far <= radius / 2
            children.append(self._node(rows[near], far[near]))
            rows = rows[~near]
        return Node(start, self.filled, radius, children)


def linked_pairs(left: CoverTree, right: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers in ``left`` and ``right`` of all pairs with at least that cosine, in batches."""
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    waiting = [([left.root], [right.root])]
    while waiting:
        ours, theirs = waiting.pop()
        for at in range(0, len(ours), 1024):
            some = ours[at : at + 1024]
            a, b = left.points[[n.start for n in some]], right.points[[n.start for n in theirs]]
            apart = np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))
            apart -= np.array([n.radius for n in some])[:, None] + np.array([n.radius for n in theirs])
            for i, j in np.argwhere(apart <= reach).tolist():
                one, other = some[i], theirs[j]
                if one.children or other.children:
                    waiting.append((one.children or [one], other.children or [other]))
                    continue
                for start in range(one.start, one.stop, 1024):
                    close = np.argwhere(left.points[start : min(start + 1024, one.stop)] @ right.points[other.start : other.stop].T >= cosine)
                    if len(close):
                        yield left.order_of_rows[start + close[:, 0]], right.order_of_rows[other.start + close[:, 1]]


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` points, the smallest one that the edges connect it to."""
    label = np.arange(size)
    while len(a) and (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return label


def unit(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    rows = matrix(vectors)
    rows = np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links of a task's ``build`` rows to its other rows.

    Returns for each row its node, the number of vectors linked to it (itself
    included; zero for other rows) and a ``root`` of the rows it hangs
    together with here.
    """
    nodes, copies, build = (table[name].to_numpy() for name in ("node", "copies", "build"))
    points = unit(table["embedding"])
    ours, theirs = np.flatnonzero(build), np.flatnonzero(~build)
    links = np.zeros(len(nodes), np.int64)
    # A row that is on both sides stands for one point of the graph.
    names, point = np.unique(nodes, return_inverse=True)
    reached = np.arange(len(names))

    def join(edges: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        a, b = (np.concatenate(ends) for ends in zip(*edges, (np.arange(len(names)), reached)))
        return smallest_reachable(len(names), a, b)

    if len(ours) and len(theirs):
        edges: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0
        for a, b in linked_pairs(CoverTree(points[ours]), CoverTree(points[theirs]), cosine):
            a, b = ours[a], theirs[b]
            np.add.at(links, a, copies[b])
            edges.append((point[a], point[b]))
            held += len(a)
            if held > EDGES_AT_A_TIME:
                reached, edges, held = join(edges), [], 0
        reached = join(edges)
    return pa.table({"node": nodes, "links": links, "root": names[reached[point]]})


def top_level(classes: DataFrame) -> tuple[dict, dict]:
    """Centres and covering radii of the top-level nodes, for labels too large for one node.

    There is about one centre per NODE_ROWS vectors, so both stay thousands of
    times smaller than the table.
    """
    sizes = {r["label"]: r["count"] for r in classes.groupBy("label").count().where(F.col("count") > NODE_ROWS).collect()}
    if not sizes:
        return {}, {}
    rate = F.create_map(*[F.lit(x) for label, count in sizes.items() for x in (label, (count // NODE_ROWS + 8) / count)])
    draw = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    chosen = classes.where(F.col("label").isin(*sizes)).where(draw < rate[F.col("label")]).select("label", "embedding").toArrow()
    labels = np.array(chosen["label"].to_pylist())
    points = unit(chosen["embedding"])
    centres = {label: points[labels == label] for label in set(labels.tolist())}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, rows in by_label(batch, centres):
                apart = distances(batch, rows, centres[label])
                home = apart.argmin(axis=1)
                far = np.zeros(len(centres[label]))
                np.maximum.at(far, home, apart.min(axis=1))
                named = pa.array([label] * len(far), batch.schema.field("label").type)
                yield pa.RecordBatch.from_pydict({"label": named, "cell": np.arange(len(far), dtype=np.int32), "radius": far})

    label_type = classes.schema["label"].dataType.simpleString()
    farthest = classes.select("label", "embedding").mapInArrow(nearest, f"label {label_type}, cell int, radius double").groupBy("label", "cell").agg(F.max("radius").alias("radius"))
    radii = {label: np.zeros(len(c)) for label, c in centres.items()}
    for r in farthest.collect():
        radii[r["label"]][r["cell"]] = r["radius"]
    return centres, radii


def by_label(batch: pa.RecordBatch, known: dict) -> Iterator[tuple[object, np.ndarray]]:
    labels = np.array(batch["label"].to_pylist())
    for label in set(labels.tolist()) & known.keys():
        yield label, np.flatnonzero(labels == label)


def distances(batch: pa.RecordBatch, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    points = unit(batch["embedding"].take(pa.array(rows)), centres.shape[1])
    return np.sqrt(np.maximum(0, 2 - 2 * (points[:, : centres.shape[1]] @ centres.T)))


def deal_to_nodes(classes: DataFrame, reach: float) -> DataFrame:
    """Add ``cells``: the top-level nodes that each vector may have links in, its own first."""
    centres, radii = top_level(classes)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells: list[list[int]] = [[0]] * batch.num_rows
            for label, rows in by_label(batch, centres):
                apart = distances(batch, rows, centres[label])
                home = apart.argmin(axis=1).tolist()
                for row, own, near in zip(rows.tolist(), home, apart <= radii[label] + reach + SLACK):
                    cells[row] = [own, *(c for c in np.flatnonzero(near).tolist() if c != own)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return classes.mapInArrow(dealt, StructType([*classes.schema.fields, StructField("cells", ArrayType(IntegerType()))]))


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links and group of every vector among those with the same label.

    Reads ``vec_id``, ``label`` and ``embedding``. Returns vec_id, n_links
    (other vectors of the label with at least that cosine), component_id
    (smallest vec_id reachable over links) and kept (vec_id = component_id).
    Vectors without label, and null, zero or non-finite ones, have no links.
    Equal vectors are compared once and counted as often as they occur. Groups
    of any density are split into blocks of bounded size, and tasks return
    counts and one connecting edge per vector, never all pairs.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    some = F.exists(F.col("embedding"), lambda x: x != 0)
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & F.coalesce(some, F.lit(False))
    classes = cut(rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    dealt = cut(deal_to_nodes(classes, reach)).select("label", "embedding", "node", "copies", F.posexplode("cells").alias("place", "cell"))

    parts = lambda count: F.ceil(count / NODE_ROWS).cast("int")
    sizes = dealt.groupBy("label", "cell").agg(parts(F.count_if(F.col("place") == 0)).alias("builds"), parts(F.count("*")).alias("probes"))
    member = dealt.join(sizes.where("builds > 0"), ["label", "cell"])
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["label", "cell", "embedding", "node", "copies"]
    build = member.where("place = 0").select(*columns, F.lit(True).alias("build"), own("builds").alias("ours"), all_of("probes").alias("theirs"))
    probe = member.select(*columns, F.lit(False).alias("build"), own("probes").alias("theirs"), all_of("builds").alias("ours"))
    linked = cut(
        build.unionByName(probe).groupBy("label", "cell", "ours", "theirs").applyInArrow(lambda table: link_block(table, cosine), "node long, links long, root long")
        .groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = linked.groupBy("node").agg((F.sum("links") - 1).alias("n_links")).join(groups, "node", "left")
    labelled = classes.join(found, "node").select("label", "embedding", "n_links", F.coalesce("component", "node").alias("component_id"))
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = rows.where(sound).join(labelled, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
