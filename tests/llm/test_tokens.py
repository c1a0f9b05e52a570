"""Encoding and token files agree with the tokenizers library and read back exactly."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, token_files
from pyspark.sql import functions as F
from tests.llm.samples import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [*ODD, prose(1, 400), "Don't stop. <|endoftext|> Go on,\nnow!  \n\n Yes  "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    docs = documents(spark, TEXTS)
    encoded = docs.select("doc_id", bpe.encode(docs, F.col("text"), FILE).alias("ids"))
    for row in encoded.withColumn("back", bpe.decode(encoded, F.col("ids"), FILE)).collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_white_space_and_scripts_in_any_order(library):
    with open(FILE, encoding="utf-8") as file:
        encoder = bpe.BytePairs(file.read())
    draw = random.Random(3)
    parts = [" ", "\n", "\t", " a", "B", "é", "1", "½", "'s", "***", "<|endoftext|>", "\x85", "日", "्", " ", "."]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_numbers_read_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.pack(values[:n])
        assert token_files.unpack(control, data, n).tolist() == values[:n].tolist()
        assert len(control) == -(-n // 4)


def test_rows_packed_together_equal_rows_packed_alone():
    """Also rows without values, first, last and in between."""
    counts = np.array([0, 1, 5, 0, 0, 4, 3, 0])
    values = np.array([7, 0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7, 1, 2, 300], np.uint32)
    control, data = token_files.pack_rows(values, counts)
    rows = np.split(values, np.cumsum(counts)[:-1])
    assert list(zip(control.to_pylist(), data.to_pylist(), strict=True)) == [token_files.pack(row) for row in rows]
    assert token_files.unpack_rows(control, data, counts).tolist() == values.tolist()


def test_token_file_holds_all_documents_in_id_order(spark, library, tmp_path):
    ids = [5, 3, 9, None, 1, 3, 0, 12, 11, 10, 4]
    token_files.write_tokens(documents(spark, TEXTS, ids), str(tmp_path / "t"), FILE, end_id=0)
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    want = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in zip(ids, TEXTS, strict=True))
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(got) == want and [g[0] for g in got] == [w[0] for w in want]
    assert [r.start for r in rows] == [sum(len(g[1]) for g in got[:k]) for k in range(len(got))]


def test_empty_table(spark, tmp_path):
    docs = documents(spark, ["x"]).limit(0)
    token_files.write_tokens(docs, str(tmp_path / "t"), FILE)
    assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0
