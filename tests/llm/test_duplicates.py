"""Repeat removal, the similarity join and decontamination against brute force."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import decontaminate, jaccard_join, repeats
from tests.llm.samples import ODD, documents, prose


def test_removed_bytes_equal_brute_force(spark):
    passage, size = prose(1, 90), 200
    texts = [
        *ODD,
        prose(2, 80) + passage + prose(3, 60),
        passage[7:350] + prose(4, 30),
        prose(5, 40) + " é" + passage[100:],
        "ab" * 400,
        prose(6, 100),
        prose(6, 100),
        prose(7, 300),
    ]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), size).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        assert bytes(got[k].kept) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert sum(s.stop - s.start for s in got[k].spans) == sum(gone) and got[k].n_bytes == len(t)


def test_first_place_stays_and_rows_without_ids_count(spark):
    text = prose(8, 100)
    kept = repeats.remove_repeats(documents(spark, [text, text, None, prose(9, 90)], [4, 2, None, None]), 200, keep_first=True).collect()
    assert sorted(len(r.kept) for r in kept) == sorted([0, 0, len(text), len(prose(9, 90))])
    assert {"row", "node", "size", "lang"} <= set(kept[0].asDict())
    assert repeats.remove_repeats(documents(spark, [text]).limit(0), 200).count() == 0


def test_repeated_words_equal_brute_force(spark):
    passage, size = prose(30, 70).split(), 51
    unparted = "".join(chr(0x4E00 + 7 * k) for k in range(60))
    texts = [
        *ODD,
        " ".join([prose(31, 40), *passage, prose(32, 9)]),
        prose(33, 30) + " é\n" + "\n ".join(passage[5:56]) + "\t" + prose(34, 20),
        " ".join([*passage[:50], prose(35, 60)]),
        " ".join(["a b c"] * 30),
        prose(36, 51) + "\n",
        " " + prose(36, 51),
        unparted + " " + prose(37, 5),
        prose(38, 5) + " " + unparted,
    ]
    split = [[w for part in (t or "").split() for w in (part if part in unparted else [part])] for t in texts]
    seen = Counter(tuple(t[i : i + size]) for t in split for i in range(len(t) - size + 1))
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(documents(spark, texts), min_words=size).collect()}
    for k, t in enumerate(split):
        gone = {i + j for i in range(len(t) - size + 1) if seen[tuple(t[i : i + size])] > 1 for j in range(size)}
        assert got[k].split() == [w for i, w in enumerate(t) if i not in gone] if gone else got[k] == (texts[k] or ""), k


def test_pipeline_cuts_repeats_by_words(spark):
    """Passages of 60 and 50 words, both under 400 bytes."""
    long, short = prose(40, 60, "abde"), prose(41, 50, "abde")
    assert len(long) < 400
    texts = [f"{prose(42, 80)} {long}", f"{prose(43, 80)} {long} {prose(44, 9)}", f"{prose(45, 80)} {short}", f"{prose(46, 80)} {short}", long, None]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    want = {0: texts[0], 1: f"{prose(43, 80)} {prose(44, 9)}", 2: texts[2], 3: texts[3], 5: ""}
    assert got == {k: (t, len(t)) for k, t in want.items()}


def test_classes_and_links_equal_brute_force(spark):
    words = prose(10, 200).split()
    near = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (20, 60, 100, 140)]
    texts = [*ODD, " ".join(words), *near, " ".join(words).upper(), " ".join(words[:100]), prose(11, 200), prose(12, 50)]
    sets = [frozenset(jaccard_join.shingle_set((t or "").encode(), 5).tolist()) for t in texts]
    kinds = list(dict.fromkeys(s for s in sets if s))
    linked = {s: [o for o in kinds if o != s and len(s & o) >= 0.8 * len(s | o)] for s in kinds}
    group = {s: sets.index(s) for s in kinds}
    for _ in kinds:
        group = {s: min([group[s], *(group[o] for o in linked[s])]) for s in kinds}
    for r in jaccard_join.similarity_classes(documents(spark, texts)).collect():
        s = sets[r.doc_id]
        want = (group[s], len(linked[s]), sets.count(s) - 1) if s else (r.doc_id, 0, 0)
        assert (r.class_id, r.n_links, r.n_copies) == want, r.doc_id
    kept = {r.doc_id for r in jaccard_join.one_of_each_class(documents(spark, texts)).collect()}
    assert kept == {group[s] if s else k for k, s in enumerate(sets)}
    assert jaccard_join.similarity_classes(documents(spark, ["a"]).limit(0)).count() == 0


def test_block_pairs_count_each_link_once(spark, monkeypatch):
    """A cluster of more classes than a block holds."""
    words = prose(13, 300).split()
    texts = [" ".join([*words[: 5 * k], f"other{k}", *words[5 * k + 1 :]]) for k in range(50)]
    monkeypatch.setattr(jaccard_join, "BLOCK", 12)
    got = jaccard_join.similarity_classes(documents(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 49)}


def test_texts_from_one_template_part(spark, monkeypatch):
    """Sixty texts share half of their words; ten of them have a near copy."""
    template = prose(50, 150)
    texts = [f"{template} {prose(60 + k, 150)}" for k in range(60)]
    texts += [f"{t} {prose(200 + k, 6)}" for k, t in enumerate(texts[:10])]
    sizes = []
    inner = jaccard_join._split

    def split(clusters, classes, threshold):
        parted = inner(clusters, classes, threshold)
        sizes.extend(max([r[0] for r in c.groupBy("component").count().select("count").collect()]) for c in (clusters, parted))
        return parted

    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    monkeypatch.setattr(jaccard_join, "_split", split)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similarity_classes(documents(spark, texts)).collect()}
    assert got == {k: (k % 60, int(k < 10 or k >= 60)) for k in range(70)}
    assert sizes[0] > 5 >= sizes[1]


def test_pairs_at_the_threshold_meet():
    """Share of made-up pairs of sets at similarity 0.8 that share a path; the trees promise 0.999 on average."""
    draw, depth = np.random.default_rng(5), jaccard_join.FINE_DEPTH
    walks = [(jaccard_join.DEPTHS[-1], jaccard_join.RUNS), (depth, jaccard_join.runs_for(jaccard_join.RECALL, depth, 0.8))]
    met = np.zeros(len(walks))
    for _ in range(200):
        values = draw.integers(0, 2**63, 500, dtype=np.uint64)
        pair = [jaccard_join.minhashes(s) for s in (values[:450], np.append(values[:400], values[450:]))]
        met += [len(np.intersect1d(*[jaccard_join.paths(s, d, 0.8, n) for s in pair])) > 0 for d, n in walks]
    assert (met / 200 >= 0.95).all()


def test_tiling_equals_brute_force():
    """Texts of few different words, where matches overlap and repeat."""
    draw = np.random.default_rng(6)
    for _ in range(300):
        kinds = draw.integers(0, 2**63, draw.integers(1, 5), dtype=np.uint64)
        doc, item = (kinds[draw.integers(0, len(kinds), draw.integers(0, n))] for n in (40, 25))
        least = int(draw.integers(1, 6))
        free, want = [set(range(len(doc))), set(range(len(item)))], []
        while True:
            found = []
            for i in range(len(doc)):
                for j in range(len(item)):
                    n = 0
                    while i + n in free[0] and j + n in free[1] and doc[i + n] == item[j + n]:
                        n += 1
                    found.append((-n, i, j))
            n, i, j = min(found, default=(0, 0, 0))
            if -n < least:
                break
            want.append((-n, i, j))
            free = [free[0] - set(range(i, i - n)), free[1] - set(range(j, j - n))]
        assert decontaminate.tiles(doc, item, least) == want


def test_very_long_repetitive_texts_are_tiled():
    word = np.arange(1, 4, dtype=np.uint64)
    assert decontaminate.tiles(np.tile(word, 40_000), np.tile(word, 30_000), 5) == [(90_000, 0, 0)]


def test_reordered_benchmark_passages_are_found(spark):
    items = [prose(20, 30), prose(21, 24), "too short", None, prose(22, 40)]
    a = items[0].split()
    texts = [
        *ODD,
        prose(23, 50) + " " + items[0].title().replace(" ", ", ") + " " + prose(24, 50),
        " ".join([*a[15:], *prose(25, 20).split(), *a[:15]]),
        prose(26, 30) + " " + " ".join(a[:20]),
        "too short",
        items[1] + " " + items[4],
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs, n = documents(spark, texts), len(ODD)
    got = {(r.doc_id, r.item_id): len(r.tiles) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {(n, 0): 1, (n + 1, 0): 2, (n + 4, 1): 1, (n + 4, 4): 1}
    kept = {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {n, n + 1, n + 4}
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0
