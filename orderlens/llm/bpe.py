"""Byte-pair encoding and decoding with the vocabulary of a byte-level tokenizer file.

A word starts as a doubly linked list of single-byte symbols. A priority queue holds
the merges that neighbouring symbols allow, by rank; the best one joins two symbols
and adds the merges with the new neighbours. Entries whose symbols have changed
since are skipped. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encoded pieces that a worker gathers before it forgets old ones; some 50 MB. More take
#: memory and save time: new words are merged one by one.
REMEMBERED = 200_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary strings: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(dict):
    """Token ids (32-bit integers in bytes) of pieces of text, remembered while they are in use.

    A piece is what stands between two blanks, with the blank before it, or with the
    line end before it. A word always ends there, so pieces can be encoded by
    themselves. When ``remembered`` pieces have gathered they become the older ones,
    and those not used again until the next time are forgotten.
    """

    def __init__(self, remembered: int = REMEMBERED) -> None:
        super().__init__()
        self.remembered = remembered
        self.older: dict[str, bytes] = {}
        self.inner = lru_cache(maxsize=remembered // 10)(self.word_ids)  # words that no blank precedes

    def word_ids(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        out = self.older.get(piece)
        if out is None:
            words = WORDS.findall(piece if piece[:1] == "\n" else " " + piece)
            out = self.word_ids(words[0]) if len(words) == 1 else b"".join([self[w[1:]] if w[0] == " " != w else self.inner(w) for w in words])
        self[piece] = out
        return out

    def plain_ids(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        parts, words = text.replace("\n", " \n").split(" "), text.split()
        if len(parts) != len(words) or len("".join(words)) + len(words) - 1 != len(text):  # other white space
            return b"".join(map(self.word_ids, WORDS.findall(text)))
        return b"".join([*map(self.word_ids, WORDS.findall(parts[0])), *map(self.__getitem__, parts[1:])])


class BytePairs(PieceIds):
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        super().__init__(remembered)
        spec = json.loads(definition)
        self.check(spec)
        model = spec["model"]
        vocab, letters = model["vocab"], byte_letters()
        self.single = [vocab[letters[b]] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # Rank by left and right symbol, and the symbol that each rank makes.
        self.ranks, self.joined = [{} for _ in range(max(vocab.values()) + 1)], []
        for a, b in pairs:
            self.ranks[vocab[a]][vocab[b]] = len(self.joined)
            self.joined.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        to_byte = {letter: b for b, letter in letters.items()}
        self.strings = {i: bytes(to_byte[c] for c in s) for s, i in vocab.items() if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}

    @staticmethod
    def check(spec: dict) -> None:
        """Raise an error unless words can be encoded one by one."""
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model["type"] != "BPE" or not plain or spec.get("normalizer") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE files without a normalizer are supported")

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        ranks, joined, n = self.ranks, self.joined, len(word)
        symbols = [self.single[b] for b in word]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is a rank and a place, so that the lowest rank and then the first place comes first.
        # The last entry made for a place is the one that holds; -1 if its pair can't merge.
        bits = n.bit_length()
        place, holds, queue = (1 << bits) - 1, [-1] * n, []
        for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)):
            if (rank := ranks[a].get(b)) is not None:
                holds[i] = entry = rank << bits | i
                queue.append(entry)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & place
            if holds[i] != entry:
                continue
            j = after[i]
            symbols[i] = symbol = joined[entry >> bits]
            symbols[j] = holds[i] = holds[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks[symbol].get(symbols[k])) is not None:
                    holds[i] = entry = rank << bits | i
                    heappush(queue, entry)
            if (h := before[i]) >= 0:
                holds[h] = -1
                if (rank := ranks[symbols[h]].get(symbol)) is not None:
                    holds[h] = entry = rank << bits | h
                    heappush(queue, entry)
        return [s for s in symbols if s >= 0]

    def word_ids(self, word: str) -> bytes:
        return array("i", self.merge(word.encode("utf-8", "replace"))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers; special tokens in it keep their ids."""
        if not self.cut or not self.cut.search(text):
            return self.plain_ids(text)
        out, start = [], 0
        for found in self.cut.finditer(text):
            out += [self.plain_ids(text[start : found.start()]), array("i", [self.special[found[0]]]).tobytes()]
            start = found.end()
        return b"".join([*out, self.plain_ids(text[start:])])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str, remembered: int) -> BytePairs:
    return BytePairs(definition, remembered)


def _shared(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    BytePairs(definition)
    return df.sparkSession.sparkContext.broadcast(definition)


def encode(df: DataFrame, text: Column, tokenizer_file: str, remembered: int = REMEMBERED) -> Column:
    """Column of token ids (array<int>) for ``text``; null and empty texts have none.

    Each Python worker remembers the ids of ``remembered`` pieces of text and up to as many older ones.
    The tokenizer file is read where the query is built and broadcast to the tasks.
    """
    shared = _shared(df, tokenizer_file)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoder, ends, out = _encoder(shared.value, remembered), [0], []
        for text in texts:
            out.append(encoder.encode(text.as_py() or ""))
            ends.append(ends[-1] + len(out[-1]) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(out))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return run.asNondeterministic()(text)


def decode(df: DataFrame, ids: Column, tokenizer_file: str) -> Column:
    """Column of texts for token ``ids``; null for null."""
    shared = _shared(df, tokenizer_file)

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, 0)
        return pa.array([encoder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())

    return run(ids)
