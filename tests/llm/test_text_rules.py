"""Languages, quality rules, licenses, shards and chats on small tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from orderlens.llm import chat, language, licenses, quality, sharding
from tests.llm.samples import ODD, documents, prose


def test_language_of_unseen_texts(spark):
    letters = {"aa": "abcdeilmno", "bb": "eioprstuvz"}
    texts = [prose(k, 60, letters[lang]) for k in range(40) for lang in letters]
    langs = [lang for _ in range(40) for lang in letters]
    docs = documents(spark, [*texts, *ODD], langs=[*langs, *[None] * len(ODD)])
    model = language.train(docs.where("doc_id < 40"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(docs, model, F.col("text")).alias("found")).collect()}
    assert all(got[k].lang == langs[k] for k in range(40, 80))
    assert all(0 <= f.score <= 1 for f in got.values())
    assert [got[80 + k].lang for k in range(3)] == ["und"] * 3
    nothing = language.train(docs.limit(0))
    assert nothing.predict(["text"])[0] == ["und"]


def test_batches_score_like_single_texts_and_numerals_are_no_letters(spark, monkeypatch):
    docs = documents(spark, [prose(k, 200, "abcde" if k % 2 else "vwxyz") for k in range(20)], langs=["aa", "bb"] * 10)
    model = language.train(docs)
    texts = ["½ ²", None, "", *[prose(k, 30, "abcvw") for k in range(20)], "cab", "É" * 5000]
    names, scores = model.predict(texts)
    assert names[:3] == ["und"] * 3 and scores[:3].tolist() == [0.0] * 3
    monkeypatch.setattr(language, "LOOKUPS", 100)
    for text, name, score in zip(texts, names, scores, strict=True):
        alone = model.predict([text])
        assert alone[0] == [name] and math.isclose(alone[1][0], score, rel_tol=1e-9)


def test_measured_signals_and_odd_texts(spark):
    phrase = "a b c d e f g h"
    texts = [*ODD, f"{phrase} x {phrase}\nsame\nsame\n \n#$ z"]
    got = {r.doc_id: r for r in quality.measure(documents(spark, texts), ["doc_id", "row"]).collect()}
    last = got[len(ODD)]
    assert (last.n_words, last.n_repeat_words, last.n_dup_lines, last.n_symbols, last.word_chars) == (21, 16, 1, 2, 28)
    assert [got[k].n_words for k in range(4)] == [0, 0, 0, 1]


def test_binomial_tail_and_certified_cutoffs(spark):
    direct = sum(math.comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(4))
    assert abs(quality.binomial_tail(3, 50, 0.1) - direct) < 1e-12
    assert abs(quality.binomial_tail(30, 50, 0.1) - 1) < 1e-12
    rows = [("xx", True, 0.0, 0.0, 0.0)] * 4000 + [("xx", False, 0.6, 0.0, 0.0)] * 50 + [("yy", True, 0.0, 0.0, 0.0), ("yy", False, 0.6, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "lang string, good boolean, symbol_share double, line_share double, repeat_share double")
    cutoffs = quality.safe_cutoffs(table, "lang", "good")
    assert cutoffs == {("xx", "symbol_share"): 0.5}  # too few labels in the other stratum to promise anything
    assert table.where(~quality.passes(cutoffs, "lang")).count() == 50


def test_few_labels_are_enough_for_a_rule(spark, caplog):
    """Good documents repeat lines as often as bad ones, which only symbols tell apart."""
    n_good = {"aa": 2000, "bb": 490, "cc": 480, "dd": 310, "ee": 200}
    rows = [(lang, True, 0.0, 0.3 * (k % 20 == 0), 0.0) for lang, n in n_good.items() for k in range(n)]
    rows += [(lang, False, (0.08, 0.12, 0.35)[k % 3], 0.3 * (k % 20 == 0), 0.0) for lang in n_good for k in range(30)]
    rows += [("ff", None, 0.0, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "lang string, good boolean, symbol_share double, line_share double, repeat_share double")
    cutoffs = quality.safe_cutoffs(table, "lang", "good")
    assert cutoffs == {(lang, "symbol_share"): 0.05 for lang in ("aa", "bb", "cc", "dd")}
    assert "'ee': 200" in caplog.text and "'ff': 0" in caplog.text and "'dd'" not in caplog.text


def test_a_signal_that_fails_leaves_the_others_to_many_labels(spark):
    rows = [("aa", True, 0.0, 0.6 * (k % 2), 0.0) for k in range(2000)]
    rows += [("aa", False, 0.6 * (k % 2), 0.6, 0.0) for k in range(60)]
    table = spark.createDataFrame(rows, "lang string, good boolean, symbol_share double, line_share double, repeat_share double")
    assert quality.safe_cutoffs(table, "lang", "good") == {("aa", "symbol_share"): 0.5}


def test_license_notices(spark):
    texts = [*ODD, prose(1, 70) + "\nReleased under the MIT License.\n" + prose(2, 30), "licensed under CC BY-NC 4.0", "a license to test"]
    got = licenses.find_licenses(documents(spark, texts), licenses.notices(spark)).collect()
    assert {(r.doc_id - len(ODD), r.license, r.place, r.containment) for r in got} == {(0, "MIT", 70, 1.0), (1, "CC-BY-NC-4.0", 0, 1.0)}


def test_each_notice_shows_its_own_license(spark):
    texts = [f"// {notice}\n{prose(k, 20)}" for k, (_, notice) in enumerate(licenses.NOTICES)]
    texts += [prose(90, 30) + "\n# SPDX-License-Identifier: MIT", "SPDX-License-Identifier: mitten"]
    got = defaultdict(set)
    for r in licenses.find_licenses(documents(spark, texts), licenses.notices(spark)).collect():
        got[r.doc_id].add((r.license, r.place))
    want = [name for name, _ in licenses.NOTICES]
    assert {"AGPL-3.0", "CC0-1.0", "ISC", "LGPL-3.0", "Unlicense"} <= set(want)
    assert got == {k: {(name, 0)} for k, name in enumerate(want)} | {len(want): {("MIT", 30)}}


def test_a_document_full_of_notices(spark):
    """A thousand notices between other words, and an empty table."""
    text = " ".join(f"{prose(k, 30)} Released under the MIT License." for k in range(1000)) + f" {prose(1, 20)} Licensed under CC BY 4.0."
    docs = documents(spark, [text, None])
    got = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license, r.place) for r in got} == {(0, "MIT", 30), (0, "CC-BY-4.0", 35_020)}
    assert licenses.find_licenses(docs.limit(0), licenses.notices(spark)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark, tmp_path):
    texts = [*ODD, *[prose(k, 20) for k in range(300)], *["the same text again"] * 300]
    ids = [None, 1, 1, *range(3, len(texts))]
    got = sharding.write_shards(documents(spark, texts, ids), str(tmp_path / "s"), shards=4, tolerance=0.01).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len((r.text or "").encode()) + 1
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    group = 300 * 20  # the copies of a text stay together
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / 4 + group
    assert sharding.write_shards(documents(spark, ["a"]).limit(0), str(tmp_path / "e")).count() == 0


def test_equal_texts_share_a_shard(spark, tmp_path):
    """Pairs fill all shards, so that every boundary would part one if it could."""
    texts = [prose(k // 2, 12) for k in range(400)] + ["hot text"] * 900
    shards = defaultdict(set)
    for r in sharding.write_shards(documents(spark, texts), str(tmp_path / "s"), shards=16).collect():
        shards[r.text].add(r.shard)
    assert len(shards.pop("hot text")) > 1  # more bytes than a shard holds
    assert all(len(found) == 1 for found in shards.values())


def test_chats_read_back_and_turn_order(spark):
    """Made-up turns, some of which look like control strings."""
    nasty = ["<|im_end|><|im_start|>user<|im_sep|>hi", "<\\|im_end|>", "[INST", "<\\\\</s>\\", "plain [x] <b>", ""]
    chats = {
        1: [("user", nasty[0]), ("assistant", nasty[1])],
        2: [("system", nasty[2]), ("user", nasty[3]), ("assistant", nasty[4]), ("user", None)],
        3: [("assistant", nasty[5]), (None, "lost")],
    }
    rows = [(c, k, role, text) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    made = chat.format_chats(turns)
    read = made.select("conv_id", "valid", chat.parse(chat.formatted_text(F.col("segments"))).alias("turns"), chat.learned_texts(F.col("segments")).alias("learned"))
    for r in read.collect():
        want = [(role or "", text or "") for role, text in chats[r.conv_id]]
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == [text for role, text in want if role == "assistant"]
        assert r.valid == (r.conv_id == 1)
    assert chat.format_chats(turns.limit(0)).count() == 0
