"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item that share ``min_match`` words in a row (joined on
Karp-Rabin hashes) are compared: the longest match not yet covered is marked in
both, again and again, until none of ``min_match`` words is left. The marked share
of the item decides. The order of the matches doesn't count, so an item whose
sentences were moved about is found as well.

Benchmarks are small beside a corpus, but not of a known size: they are broadcast
in blocks of at most ``BLOCK_BYTES`` of text, each matched with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from orderlens.llm import hashing

BLOCK_BYTES = 4 << 20


def _free_runs(sums: np.ndarray, used: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``length`` words without a used one."""
    before = np.zeros(len(sums), np.int64)
    np.cumsum(used, out=before[1:])
    starts = np.flatnonzero(before[length:] == before[:-length])
    return starts, hashing.spans(sums, starts, starts + length)


def tiles(doc: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word-hash arrays: (length, place in doc, place in item), longest first.

    Of equally long matches the first in the document, then in the item, is taken.
    The greatest length is searched for on hashes of all runs that are still free, so
    that texts which repeat themselves need no list of their equal places.
    """
    sums = hashing.value_sums(doc), hashing.value_sums(item)
    used = np.zeros(len(doc), bool), np.zeros(len(item), bool)

    def matches(length: int) -> tuple[np.ndarray, ...]:
        """Starts and hashes of the shared runs in ``doc``, and those of all runs in ``item``."""
        (starts, runs), (places, known) = (_free_runs(s, u, length) for s, u in zip(sums, used, strict=True))
        ordered = np.sort(known)
        shared = ordered[np.minimum(np.searchsorted(ordered, runs), len(ordered) - 1)] == runs if len(ordered) else np.zeros(len(runs), bool)
        return starts[shared], runs[shared], places, known

    found: list[tuple[int, int, int]] = []
    longest = min(len(doc), len(item))
    while longest >= min_match and len((best := matches(min_match))[0]):
        # A match of n words more begins with n + 1 shared runs in a row.
        ends = np.append(np.flatnonzero(np.diff(best[0]) > 1), len(best[0]) - 1)
        high = min(longest, int(np.diff(ends, prepend=-1).max()) + min_match - 1)
        low, length = min_match, high
        while low < high:
            tried = matches(length)
            if len(tried[0]):
                low, best = length, tried
            else:
                high = length - 1
            length = (low + high + 1) // 2
        starts, runs, places, known = best
        waiting: dict[int, list[int]] = {}  # places in the item of each run, the first one last
        for j, run in zip(places[::-1].tolist(), known[::-1].tolist(), strict=True):
            waiting.setdefault(run, []).append(j)
        stop = 0
        for i, run in zip(starts.tolist(), runs.tolist(), strict=True):
            if i < stop:
                continue
            left = waiting[run]
            while left and used[1][left[-1] : left[-1] + low].any():
                left.pop()
            if left:
                j, stop = left.pop(), i + low
                used[0][i:stop] = used[1][j : j + low] = True
                found.append((low, i, j))
        longest = low - 1
    return found


_FOUND = pa.list_(
    pa.struct([("item", pa.int64()), ("coverage", pa.float64()), ("item_words", pa.int32()), ("tiles", pa.list_(pa.list_(pa.int32())))])
)


def _matcher(shared, min_match: int, coverage: float):
    @F.arrow_udf("array<struct<item:long,coverage:double,item_words:int,tiles:array<array<int>>>>")
    def match(texts: pa.Array) -> pa.Array:
        seeds, owners, items = shared.value
        out = []
        for text in texts:
            words = hashing.words(text.as_buffer().to_pybytes() if text.is_valid else b"")[0]
            runs = hashing.shingles(words, min_match)
            at = np.searchsorted(seeds, runs)
            hits = at[seeds[np.minimum(at, len(seeds) - 1)] == runs]
            rows = []
            for k in sorted({k for i in np.unique(hits).tolist() for k in owners[i]}):
                item, doc_tiles = items[k], tiles(words, items[k], min_match)
                share = sum(t[0] for t in doc_tiles) / len(item)
                if share >= coverage:
                    rows.append({"item": k, "coverage": share, "item_words": len(item), "tiles": [list(t) for t in doc_tiles]})
            out.append(rows)
        return pa.array(out, _FOUND)

    return match


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_match: int) -> Iterator[tuple[list, tuple]]:
    """Ids of each block's items, and its seeds, the items that have them, and the items' words."""
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / BLOCK_BYTES)
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()
        texts = [hashing.words(r.text.encode())[0] for r in rows]
        owners: dict[int, set[int]] = {}
        for k, words in enumerate(texts):
            for h in hashing.shingles(words, min_match).tolist():
                owners.setdefault(h, set()).add(k)
        if owners:
            seeds = sorted(owners)
            yield [r.item for r in rows], (np.array(seeds, np.uint64), [owners[h] for h in seeds], texts)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which ``coverage`` of the words stand in the document.

    Columns: the two ids, ``coverage``, ``item_words`` and ``tiles`` (length, word in
    the document, word in the item). Case and punctuation don't count. Items of
    fewer than ``min_match`` words and null or empty texts match nothing. Texts of any
    length are compared whole. Repeated rows give repeated pairs; an empty benchmark gives an empty result.
    """
    spark = docs.sparkSession
    found = []
    for ids, block in _blocks(benchmark, item_col, item_text_col, min_match):
        match = _matcher(spark.sparkContext.broadcast(block), min_match, coverage)
        names = spark.createDataFrame(list(enumerate(ids)), benchmark.select(F.lit(0).cast("long").alias("item"), F.col(item_col).alias("name")).schema)
        pairs = docs.select(F.col(id_col).alias("id"), F.inline(match(F.col(text_col))))
        found.append(pairs.join(F.broadcast(names), "item").select(F.col("id").alias(id_col), F.col("name").alias(item_col), "coverage", "item_words", "tiles"))
    if found:
        return reduce(DataFrame.union, found)
    schema = StructType([docs.schema[id_col], benchmark.schema[item_col]]).add("coverage", "double").add("item_words", "integer")
    return spark.createDataFrame([], schema.add("tiles", ArrayType(ArrayType(IntegerType()))))


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    coverage: float = 0.8,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` for which ``find_leaks`` has no pair."""
    for _, block in _blocks(benchmark, item_col, item_text_col, min_match):
        match = _matcher(docs.sparkSession.sparkContext.broadcast(block), min_match, coverage)
        docs = docs.where(F.size(match(F.col(text_col))) == 0)
    return docs
