"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would show every repeat of ``min_bytes`` as neighbours, but has a
row per byte. This operator sorts a sample of suffixes and still finds every
repeat, by ranking them at growing lengths:

1. Each string of ``min_bytes`` picks the anchor in it whose first ``CORE`` bytes
   hash lowest. Equal strings pick the same place, and neighbouring strings mostly
   share it, so a text has about one anchor in 140 bytes. An anchor's first rank is
   the hash of those bytes. Unique ones are done: no string that picked them repeats.
2. The others are ranked by the whole stretch that the anchor's strings cover. If
   two stretches are equal, all strings in them repeat.
3. Only anchors near the edge of a repeat are still open. One of each equal stretch
   is cut into blocks of 16 neighbouring strings, ranked by what a block's strings
   share and then by all they cover; blocks at the very edge are ranked string by
   string.

Passages can also be measured in words. Each word then stands for the eight bytes
of its hash, and the search runs over those.

Ranks are pairs of 64-bit hashes. Counting is by aggregation with partial sums and
by joins that adaptive execution can split, so a passage that a third of all
documents share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderlens.llm import hashing
from orderlens.llm.frames import materialise, numbered

CORE = 81
BLOCK = 16
#: Bytes that stand for a word.
WORD = 8
#: Strings whose anchors are searched at a time; bounds the memory for a long text.
SEGMENT = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)

_RANKED = "row long, place int, start int, stop int, core long, whole long"


def _anchors(data: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns place, start, stop, core, whole of the anchors in ``data``.

    The strings that start in [start, stop) picked the anchor at ``place``.
    """
    span = size - CORE + 1
    for base in range(0, len(data) - size + 1, SEGMENT):
        part = data[base : base + SEGMENT + size - 1]
        sums = hashing.prefix(part)
        at = np.arange(len(part) - CORE + 1)
        cores = hashing.spans(sums, at, at + CORE)
        lowest, width = (cores & ~_PLACE) | at.astype(np.uint64), 1
        while width * 2 <= span:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), width * 2
        if width < span:
            lowest = np.minimum(lowest[: len(lowest) - span + width], lowest[span - width :])
        picked = (lowest & _PLACE).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
        stop = np.append(start[1:], len(picked))
        place = picked[start]
        shape = ((place - start) * span + stop - start).astype(np.uint64)
        whole = hashing.mix(hashing.spans(sums, start, stop - 1 + size) + shape)
        yield place + base, start + base, stop + base, cores[place], whole


def _blocks(piece: bytes, place: int, start: int, stop: int, core: int, size: int, block: int) -> tuple[np.ndarray, ...]:
    """Columns start, stop, core, whole of the blocks that [start, stop) is cut into.

    ``piece`` holds the text from ``start`` on. Blocks lie at fixed distances
    from the anchor, so that equal strings meet in equal blocks.
    """
    data = np.frombuffer(piece, np.uint8)
    sums = hashing.prefix(data)
    number = np.arange((place - stop + 1) // block, (place - start) // block + 1)
    first, last = place - number * block - block + 1, place - number * block
    lo, hi = np.maximum(first, start), np.minimum(last, stop - 1)
    shared = hashing.spans(sums, last - start, first - start + size)
    shape = ((lo - first) * block + hi - lo).astype(np.uint64)
    whole = hashing.mix(hashing.spans(sums, lo - start, hi - start + size) + shape)
    shared = hashing.mix(shared + np.uint64(core % 2**64) + number.astype(np.uint64))
    return lo, hi + 1, shared, whole


def _table(schema: pa.Schema, columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    arrays = []
    for field, parts in zip(schema, columns, strict=True):
        values = np.concatenate(parts) if parts else np.empty(0, np.int64)
        values = values.view(np.int64) if values.dtype == np.uint64 else values
        arrays.append(pa.array(values).cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


_ARROW = pa.schema(
    [("row", pa.int64()), ("place", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("core", pa.int64()), ("whole", pa.int64())]
)


def _rank_anchors(size: int, in_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in _ARROW]
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if in_words:
                    data = hashing.written_words(data)[0].view(np.uint8)
                for found in _anchors(data, size):
                    for column, values in zip(columns, (np.full(len(found[0]), row), *found), strict=True):
                        column.append(values)
            yield _table(_ARROW, columns)

    return run


def _rank_blocks(size: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in _ARROW]
            for row, place, start, stop, core, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lo, hi, shared, whole = _blocks(piece, place, start, stop, core, size, block)
                for column, values in zip(columns, (np.full(len(lo), row), np.full(len(lo), place), lo, hi, shared, whole), strict=True):
                    column.append(values)
            yield _table(_ARROW, columns)

    return run


def _split(ranked: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Ranges whose strings all repeat, and the first of each kind of range that may hold some more."""
    # Both aggregates are written first: adaptive execution splits a hot rank only in joins of plain tables.
    differ = (F.min("whole") != F.max("whole")).alias("mixed")
    shared = ranked.groupBy("core").agg(F.count(F.lit(1)).alias("n"), differ).where("n > 1").select("core", "mixed")
    met = materialise(ranked.join(materialise(shared, "repeated-ranks"), "core"), "repeats")
    kinds = materialise(
        met.groupBy("core", "whole", "mixed").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place", "start", "stop")).alias("one")
        ),
        "repeat-kinds",
    )
    repeated = met.join(kinds.where("n > 1").select("core", "whole", "one"), ["core", "whole"])
    if keep_first:
        repeated = repeated.where(F.struct("row", "place", "start", "stop") != F.col("one"))
    return repeated.select("row", "start", "stop"), kinds.where("mixed").select("one.*", "core")


def _merged(pairs: list[dict], size: int, data: bytes, whole_characters: bool) -> list[list[int]]:
    """Byte ranges covered by the strings that start in ``pairs``, joined where they meet."""
    out: list[list[int]] = []
    for start, end in sorted((p["start"], p["stop"] - 1 + size) for p in pairs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    if whole_characters:
        for span in out:
            while span[0] < span[1] and data[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[1] < len(data) and span[0] < span[1] and data[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    return [s for s in out if s[0] < s[1]]


@F.arrow_udf(BinaryType())
def _word_codes(texts: pa.Array) -> pa.Array:
    return pa.array([hashing.written_words(text.as_py())[0].tobytes() for text in texts], pa.binary())


def _merged_words(pairs: list[dict], size: int, data: bytes) -> list[list[int]]:
    """Byte ranges of ``data`` for ranges of word codes: whole words with the white space after them."""
    starts = [0, *hashing.written_words(data)[1][1:].tolist(), len(data)]
    words = [(-(-a // WORD), b // WORD) for a, b in _merged(pairs, size, b"", False)]
    return [[starts[a], starts[b]] for a, b in words]


def _cut(size: int, whole_characters: bool, in_words: bool):
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    result = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])

    @F.arrow_udf("n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, pairs in zip(texts, found.to_pylist(), strict=True):
            data = text.as_py()
            if not pairs:
                gone = []
            elif in_words:
                gone = _merged_words(pairs, size, data)
            else:
                gone = _merged(pairs, size, data, whole_characters)
            edges = [0, *(x for s in gone for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if gone else data
            out.append({"n_bytes": len(data), "spans": [{"start": a, "stop": b} for a, b in gone], "kept": kept})
        return pa.array(out, result)

    return cut


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    keep_first: bool = False,
    min_words: int | None = None,
) -> DataFrame:
    """``docs`` without ``text_col``, plus ``n_bytes``, ``spans`` (removed byte ranges) and ``kept`` (binary).

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts
    anywhere else in the corpus, the same text included. Strings never cross
    texts. With ``keep_first`` the string's first place, by id, is left alone.
    With ``whole_characters`` a span's ends move inwards to the next whole
    character, so that ``kept`` stays valid UTF-8.

    With ``min_words`` a passage counts from so many words on, however many bytes
    they have, and ``min_bytes`` has no effect. White space may differ between its
    places; whole words go, with the white space after them.

    Null and empty texts have no bytes. Texts shorter than a passage stay
    whole. Rows with null or repeated ids count as texts of their own. Columns of
    ``docs`` named like the three results are replaced.
    """
    size = min_bytes if min_words is None else min_words * WORD
    if size < 2 * CORE:
        raise ValueError(f"min_bytes must be at least {2 * CORE}, min_words {-(-2 * CORE // WORD)}")
    docs, row = numbered(docs, id_col)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    in_words = min_words is not None
    long_texts = docs.select(F.col(row).alias("row"), data.alias("data")).where(F.length("data") >= (min_words if in_words else size))
    whole, still_open = _split(long_texts.mapInArrow(_rank_anchors(size, in_words), _RANKED), keep_first)

    piece = F.substring(F.col("data"), F.col("start") + 1 - F.col("from"), F.col("stop") - F.col("start") - 1 + size)
    places = still_open.groupBy("row").agg(F.collect_list(F.struct("place", "start", "stop", "core")).alias("places"))
    pieces = materialise(
        long_texts.join(places.hint("shuffle_hash"), "row")
        .select("row", (_word_codes("data") if in_words else F.col("data")).alias("data"), "places")
        .select("row", "data", F.lit(0).alias("from"), F.inline("places"))
        .select("row", "place", "start", "stop", "core", piece.alias("piece")),
        "repeat-edges",
    )
    blocks, edges = _split(pieces.mapInArrow(_rank_blocks(size, BLOCK), _RANKED), keep_first)
    inside = (F.col("e.start") >= F.col("p.start")) & (F.col("e.stop") <= F.col("p.stop"))
    edge_pieces = (
        edges.alias("e")
        .join(pieces.alias("p"), (F.col("e.row") == F.col("p.row")) & (F.col("e.place") == F.col("p.place")) & inside)
        .select("e.row", "e.place", "e.start", "e.stop", "e.core", F.col("p.piece").alias("data"), F.col("p.start").alias("from"))
        .select("row", "place", "start", "stop", "core", piece.alias("piece"))
    )
    strings, _ = _split(edge_pieces.mapInArrow(_rank_blocks(size, 1), _RANKED), keep_first)

    found = whole.union(blocks).union(strings).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("pairs"))
    results = {"n_bytes", "spans", "kept"}
    rest = [c for c in docs.columns if c.lower() not in results | {row.lower(), text_col.lower()}]
    keyed = docs.select(F.col(row).alias("row"), F.struct(*rest).alias("rest"), data.alias("data"))
    cut = _cut(size, whole_characters, in_words)
    return (
        keyed.join(found.hint("shuffle_hash"), "row", "left")
        .select("rest", cut("data", "pairs").alias("cut"))
        .select("rest.*", "cut.*")
    )
