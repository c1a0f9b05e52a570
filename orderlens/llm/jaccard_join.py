"""Self-join of texts on the Jaccard similarity of their word shingles, by chosen paths.

1. Texts with equal shingle sets form a class, and one of each class goes on.
2. A class has ``WIDTH`` MinHash values. A path picks one of them by a hash of the
   path so far and goes on to the bucket of classes with the same value; now and
   then it picks two and forks, so that a pair at the threshold keeps about one
   common path at any depth, while less similar pairs part. Buckets with a single
   class are left at every depth. ``RUNS`` independent trees bring the chance that
   a pair at the threshold meets to over 99 %; more similar pairs meet almost surely.
3. Classes that met, straight or through others, form a cluster. A cluster of more
   than ``BLOCK`` classes is split again: its classes walk ``FINE_DEPTH`` steps
   through as many trees as ``RECALL`` needs there, and two that meet stay together
   only if their MinHash values agree about as often as the threshold says. Texts
   from one template thus part, while near copies stay together.
4. All pairs of a cluster are compared exactly, on their whole shingle sets. If it is
   still large, it is compared by pairs of blocks, each a group of bounded size that
   returns a count of links for each class and not the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.llm import hashing
from orderlens.llm.frames import materialise, numbered
from orderlens.llm.graph import components

WIDTH = 128
RUNS = 16
DEPTHS = (2, 8)
FINE_DEPTH = 16
#: Least chance that a pair at the threshold meets when a large cluster is split.
RECALL = 0.999
#: Classes in a block of a cluster.
BLOCK = 400

_RANDOM = np.random.Generator(np.random.PCG64(11))
_FACTORS = _RANDOM.integers(0, 2**31, WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, WIDTH, dtype=np.uint32)


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; a shorter text is one run, none has none."""
    words = hashing.words(text)[0]
    return np.unique(hashing.shingles(words, min(n, len(words)) or 1))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """``WIDTH`` MinHash values (uint32) of a set that isn't empty."""
    low = np.full(WIDTH, 2**32 - 1, np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for start in range(0, len(folded), 512):
        part = folded[start : start + 512, None] * _FACTORS + _SHIFTS
        np.minimum(low, (part ^ (part >> np.uint32(16))).min(axis=0), out=low)
    return low


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, sketches = [], []
            for text in batch.column(1):
                found = shingle_set(text.as_buffer().to_pybytes(), n)
                second = hashing.mix(found + np.uint64(1))
                same.append(np.array([found.sum(dtype=np.uint64), second.sum(dtype=np.uint64), len(found)], np.uint64).tobytes())
                sketches.append(minhashes(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.binary()), pa.array(sketches, pa.binary())], ["row", "same", "sketch"])

    return run


def runs_for(recall: float, depth: int, threshold: float) -> int:
    """Number of trees in which a pair at the threshold shares a path of ``depth`` steps with a chance of ``recall``."""
    lost, fork = 0.0, min(1 / threshold - 1, 1.0)
    for _ in range(depth):
        parted = 1 - threshold + threshold * lost  # one pick differs, or agrees and leads nowhere
        lost = (1 - fork) * parted + fork * parted**2
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost))) if lost else 1


def paths(sketch: np.ndarray, depth: int, threshold: float, runs: int = RUNS) -> np.ndarray:
    """Distinct paths of ``depth`` steps through ``runs`` trees."""
    at = hashing.mix(np.arange(1, runs + 1, dtype=np.uint64))
    for _ in range(depth):
        draw = hashing.mix(at)
        first = (draw & np.uint64(WIDTH - 1)).astype(np.int64)
        second = ((draw >> np.uint64(8)) & np.uint64(WIDTH - 1)).astype(np.int64)
        fork = ((draw >> np.uint64(32)) < np.uint64(int((1 / threshold - 1) * 2**32))) & (first != second)
        steps = [(at, first), (at[fork], second[fork])]
        at = np.concatenate([hashing.mix(a * np.uint64(3) + (i.astype(np.uint64) << np.uint64(32)) + sketch[i]) for a, i in steps])
    return np.unique(at)


def _paths(depth: int, threshold: float, runs: int = RUNS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            found = [paths(np.frombuffer(s.as_buffer(), np.uint32), depth, threshold, runs) for s in batch.column(1)]
            if found:
                node = np.repeat(nodes, [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.concatenate(found).view(np.int64))], ["node", "path"])

    return run


@F.arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal MinHash values, which estimates the Jaccard similarity."""
    pairs = zip(a, b, strict=True)
    return pa.array([float(np.mean(np.frombuffer(x.as_buffer(), np.uint32) == np.frombuffer(y.as_buffer(), np.uint32))) for x, y in pairs], pa.float64())


def _sets(n: int):
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_buffer().to_pybytes(), n).tobytes() for t in texts], pa.binary())

    return run


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of ``sets`` whose Jaccard similarity is ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    else:
        values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)[count[code] > 1]
        code = (np.cumsum(count > 1) - 1)[code[count[code] > 1]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        shared, width = np.zeros((len(sets), len(sets)), np.int64), 4096
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
            a, b = np.searchsorted(code, [start, start + width])
            has = np.zeros((len(sets), width), np.float32)
            has[owner[a:b], code[a:b] - start] = 1
            shared += (has @ has.T).astype(np.int64)
    out = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(out, False)
    return out


def _links(threshold: float):
    schema = pa.schema([("node", pa.int64()), ("head", pa.int64()), ("links", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        linked = similar([np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]], threshold)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= block[:, None] != block
        head = np.arange(len(node))
        while True:  # the least class that each one reaches
            least = np.minimum(head, np.where(linked, head, len(head)).min(axis=1))
            if (least == head).all():
                break
            head = least
        links = linked.sum(axis=1)
        return pa.Table.from_arrays([pa.array(node[links > 0]), pa.array(node[head[links > 0]]), pa.array(links[links > 0])], schema=schema)

    return run


def _meetings(sketches: DataFrame, walk) -> DataFrame:
    """(node, head): each class on a path of several, and the first class there."""
    walked = sketches.mapInArrow(walk, "node long, path long")
    heads = walked.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("head")).where("n > 1")
    # Spark takes the paths for no larger than the sketches that they come from, and would broadcast them.
    return walked.join(heads.hint("merge"), "path").select("node", "head")


def _split(clusters: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """``clusters`` with those of more than ``BLOCK`` classes parted by longer paths; classes that meet none there go."""
    large = materialise(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("component"), "large")
    if large.isEmpty():
        return clusters
    members = clusters.join(large, "component").select("node")
    sketches = materialise(classes.join(members, "node").select("node", "sketch"), "large-sketches")
    walk = _paths(FINE_DEPTH, threshold, runs_for(RECALL, FINE_DEPTH, threshold))
    met = materialise(_meetings(sketches, walk).where("node <> head").distinct(), "fine-paths")
    likely = threshold - 5 * math.sqrt(threshold * (1 - threshold) / WIDTH)  # five standard errors below
    both = met.join(sketches, "node").join(sketches.select(F.col("node").alias("head"), F.col("sketch").alias("other")), "head")
    alike = both.where(_agreement("sketch", "other") >= likely).select(F.col("node").alias("a"), F.col("head").alias("b"))
    return clusters.join(large, "component", "left_anti").select("node", "component").union(components(materialise(alike, "alike")))


def _clusters(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of the classes that meet another one on a path."""
    left = classes.where("sketch IS NOT NULL").select("node", "sketch")
    for depth in DEPTHS:
        met = materialise(_meetings(left, _paths(depth, threshold)), "paths")
        left = left.join(met.select("node").distinct(), "node", "left_semi")
    clusters = materialise(components(met.select(F.col("node").alias("a"), F.col("head").alias("b"))), "coarse-clusters")
    return _split(clusters, classes, threshold)


def _classified(docs: DataFrame, threshold: float, words: int, id_col: str, text_col: str) -> tuple[DataFrame, str, DataFrame]:
    """``docs`` with row numbers, their column, and (row, class_id, n_links, n_copies)."""
    docs, row = numbered(docs, id_col)
    texts = docs.select(F.col(row).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = materialise(texts.mapInArrow(_sketch(words), "row long, same binary, sketch binary"), "sketches")
    classes = materialise(
        sketches.where("sketch IS NOT NULL")
        .groupBy("same")
        .agg(F.min(F.struct("row", "sketch")).alias("one"), F.count(F.lit(1)).alias("n"))
        .select("same", F.col("one.row").alias("node"), F.col("one.sketch").alias("sketch"), "n"),
        "classes",
    )
    clusters = materialise(_clusters(classes, threshold), "clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sets = texts.join(placed.withColumnRenamed("node", "row").hint("shuffle_hash"), "row").select(
        "component", F.col("row").alias("node"), "blocks", "block", _sets(words)("text").alias("shingles")
    )
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "shingles"
    )
    pairs = met.groupBy("component", "low", "high")
    links = materialise(pairs.applyInArrow(_links(threshold), "node long, head long, links long"), "links")

    joined = components(links.select(F.col("node").alias("a"), F.col("head").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node")
    by_class = classes.join(totals, "node", "left").select("same", "node", "n", "links", "component")
    worded = F.col("worded")
    by_row = (
        sketches.select("row", "same", F.col("sketch").isNotNull().alias("worded"))
        .join(by_class, "same", "left")
        .select(
            "row",
            F.when(worded, F.coalesce("component", "node")).otherwise(F.col("row")).alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.when(worded, F.col("n") - 1).otherwise(0).cast("long").alias("n_copies"),
        )
    )
    return docs, row, by_row


def similarity_classes(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, ``class_id``, ``n_links``, ``n_copies``) of each row of ``docs``.

    Rows are in one class if a chain of links joins them; a link joins texts whose
    sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or
    more. ``class_id`` is the least row number of the class (the id itself, where ids
    are unique whole numbers). ``n_links`` counts the other shingle sets that the
    row's own is linked to, ``n_copies`` the other rows with an equal set.

    Case and punctuation don't count. A text of fewer words is one shingle. Texts
    without words, null ones included, are alone in their class. Rows with null or
    repeated ids are rows of their own.
    """
    docs, row, by_row = _classified(docs, threshold, words, id_col, text_col)
    ids = docs.select(F.col(row).alias("row"), F.col(id_col))
    return ids.join(by_row, "row").select(id_col, "class_id", "n_links", "n_copies")


def one_of_each_class(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stand first in their class of ``similarity_classes``."""
    docs, row, by_row = _classified(docs, threshold, words, id_col, text_col)
    first = by_row.where("row = class_id").select(F.col("row").alias(row))
    return docs.join(first.hint("shuffle_hash"), row, "left_semi").drop(row)
