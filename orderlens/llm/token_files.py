"""Token ids of a corpus in compact files, in the order of the documents' ids.

Ids are replaced by their rank by frequency, so that the commonest 256 take one byte,
the next 65,280 two, and so on. The lengths stand in separate control bytes, four to
a byte; a table with a row per control byte turns them back into lengths, and numpy
then spreads the data bytes out in one step.

A token file is a folder of three Parquet tables, which Spark commits as a whole:
``rows`` (doc_id, part, before, n_tokens, control, data) sorted by id, ``parts`` with
the number of ids before each part, and ``ranks`` with the id of each rank.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bpe import BytePairs, PieceIds, byte_letters
from orderlens.llm.frames import materialise

#: Lengths of the four values behind each control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)


#: Encoded pieces that a worker remembers, twice at most; some 170 MB for each time.
REMEMBERED = 600_000


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into binaries of ``sizes`` bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    if ends[-1] > np.iinfo(np.int32).max:
        raise ValueError("a batch of token ids must stay below 2 GB; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(binaries: pa.Array, kind: str) -> np.ndarray:
    """The values in all ``binaries`` one after another."""
    return np.frombuffer(b"".join(binaries.to_pylist()), kind)


def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes that each row of ``counts`` values takes, and the place of each value among all lengths."""
    controls = -(-counts // 4)
    skipped = np.cumsum(controls * 4 - counts) - (controls * 4 - counts)
    return controls, np.arange(counts.sum()) + np.repeat(skipped, counts)


def _chosen(lengths: np.ndarray) -> tuple[int, np.ndarray]:
    """Bytes of the longest value, and which of so many bytes each value takes."""
    width = int(lengths.max(initial=1))
    return width, np.arange(width, dtype=np.uint8) < lengths[:, None]


def pack_rows(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of rows that hold ``counts`` of the ``values`` (uint32) each."""
    lengths = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    controls, places = _places(counts)
    codes = np.zeros(controls.sum() * 4, np.uint8)
    codes[places] = lengths
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    lengths += 1
    width, chosen = _chosen(lengths)
    data = values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)[:, :width][chosen]
    before = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    ends = np.cumsum(counts)
    return _binaries(control, controls), _binaries(data, before[ends] - before[ends - counts])


def unpack_rows(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The values that ``pack_rows`` coded, of all rows one after another."""
    lengths = LENGTHS[_joined(control, "u1")].reshape(-1)[_places(counts)[1]]
    out = np.zeros((len(lengths), 4), np.uint8)
    width, chosen = _chosen(lengths)
    out[:, :width][chosen] = _joined(data, "u1")
    return out.view("<u4").reshape(-1)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ``values`` (uint32)."""
    control, data = pack_rows(values, np.array([len(values)]))
    return control[0].as_py(), data[0].as_py()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` coded."""
    return unpack_rows(pa.array([control]), pa.array([data]), np.array([count]))


class _Library(PieceIds):
    """Encodes texts with the tokenizers library.

    A piece not yet known goes to the library's merging model word by word, which spares the
    tracking of offsets. Texts with special tokens go to the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__(REMEMBERED)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        BytePairs.check(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})

    def word_ids(self, word: str) -> bytes:
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        return self.plain_ids(text)


@lru_cache(maxsize=1)
def _library(definition: str) -> _Library:
    return _Library(definition)


def _encode(shared, end_id: int, width: str):
    end = np.array([end_id], np.uint32).tobytes()

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        encode = _library(shared.value).encode
        return pa.array([np.frombuffer(encode(t.as_py() or "") + end, np.uint32).astype(width).tobytes() for t in texts], pa.binary())

    return run


def _count(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_joined(batch.column(0), width), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return run


def _pack_rows(shared, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) // np.dtype(width).itemsize
            ends = before + np.cumsum(counts)
            packed = pack_rows(shared.value[_joined(batch.column(1), width)], counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()), pa.array(ends - counts), pa.array(counts), *packed],
                ["doc_id", "part", "before", "n_tokens", "control", "data"],
            )
            before += int(counts.sum())

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each text of ``docs``, add ``end_id``, and write a token file to the new folder ``path``.

    The tokenizer must be byte-level without a normalizer. Null and empty texts
    have only the end id. Null ids come first; rows with equal ids are ordered by
    a hash of their tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    size = max(_Library(definition).tokenizer.get_vocab_size(), end_id + 1)
    width = "<u2" if size <= 1 << 16 else "<u4"
    encode = _encode(spark.sparkContext.broadcast(definition), end_id, width)
    ids = docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("ids"))
    encoded = materialise(ids.withColumn("tie", F.xxhash64("ids")), "token-ids")

    counts = encoded.select("ids").mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [r.id for r in sorted(counts.collect(), key=lambda r: (-r.n, r.id))]  # a row per vocabulary entry at most
    ranks = np.zeros(size, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id int").coalesce(1).write.parquet(f"{path}/ranks")

    id_type = docs.schema[id_col].dataType.simpleString()
    # Range keys are sampled to the driver, so a hash stands for the tokens.
    ordered = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "ids")
    packed = ordered.select("doc_id", "ids").mapInArrow(
        _pack_rows(spark.sparkContext.broadcast(ranks), width),
        f"doc_id {id_type}, part int, before long, n_tokens long, control binary, data binary",
    )
    packed.write.option("compression", "zstd").parquet(f"{path}/rows")
    sums = spark.read.parquet(f"{path}/rows").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token file; ``ids`` are little-endian 32-bit integers in a binary.

    ``start`` is the number of ids of all documents before this one.
    """
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r.id for r in table], "<u4"))

    @F.arrow_udf("binary")
    def run(control: pa.Array, data: pa.Array, count: pa.Array) -> pa.Array:
        counts = count.to_numpy()
        return _binaries(shared.value[unpack_rows(control, data, counts)].view(np.uint8), counts * 4)

    rows = spark.read.parquet(f"{path}/rows").join(spark.read.parquet(f"{path}/parts"), "part")
    return rows.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", run("control", "data", "n_tokens").alias("ids"))
