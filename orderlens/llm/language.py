"""Language identification by naive Bayes over hashed character n-grams.

Training counts each language's n-grams in Spark tasks and adds the counts up by
(language, bucket). The model is a matrix of log-probabilities with a row per
bucket and a column per language; its size does not depend on the corpus, and it
is broadcast. Scoring looks the n-grams of a text up in it and adds the rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Largest number of languages, so that the broadcast matrix stays below 64 MB.
MAX_LANGUAGES = 256
#: A text counts as at most this many n-grams in its score, or every long text would score 1.
EVIDENCE = 60
#: Characters taken at a time, which bounds the memory for a long text.
PIECE = 1 << 18
#: Log-probabilities looked up at a time.
LOOKUPS = 1 << 21
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of ``text``: small letters, everything else as one blank."""
    for start in range(0, len(text), PIECE):
        piece = _NO_LETTERS.sub(" ", text[start : start + PIECE].lower())
        chars = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), np.uint32)
        for n in ORDERS:
            if len(chars) < n:
                continue
            code = np.full(len(chars) - n + 1, n, np.uint32)
            for i in range(n):
                code = (code ^ chars[i : i + len(code)]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            yield code & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in name order, their log-priors, and log-probabilities by bucket and language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and a score from 0 to 1; ``und`` and 0 if it has no letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [k for k, text in enumerate(texts) if text and _LETTER.search(text)] if self.languages else []
        if not known:
            return names, scores
        total, n = np.zeros((len(known), len(self.languages))), np.zeros(len(known))
        step, waiting, owners, gathered = max(1, LOOKUPS // len(self.languages)), [], [], 0

        def add() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            np.add.at(total, owners, np.add.reduceat(self.weights[np.concatenate(waiting)], starts, axis=0, dtype=np.float64))

        for row, k in enumerate(known):
            for found in ngram_buckets(texts[k]):
                n[row] += len(found)
                for part in (found[i : i + step] for i in range(0, len(found), step)):
                    if gathered + len(part) > step:
                        add()
                        waiting, owners, gathered = [], [], 0
                    waiting.append(part)
                    owners.append(row)
                    gathered += len(part)
        add()
        total = (total + self.priors) * np.minimum(1.0, EVIDENCE / n)[:, None]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        scores[known] = odds[np.arange(len(known)), best] / odds.sum(axis=1)
        for k, language in zip(known, best.tolist(), strict=True):
            names[k] = self.languages[language]
        return names, scores


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    texts: dict[str, int] = defaultdict(int)
    for batch in batches:
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            waiting[lang].extend(ngram_buckets(text))
            texts[lang] += 1
        for lang, found in waiting.items():
            if found:
                counts[lang] += np.bincount(np.concatenate(found), minlength=BUCKETS)
    for lang, n in texts.items():
        used = np.flatnonzero(counts[lang])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(used) + 1), pa.string()), pa.array([-1, *used], pa.int32()), pa.array([n, *counts[lang][used]], pa.int64())],
            ["lang", "bucket", "n"],
        )


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on every row of ``labelled`` whose language and text aren't null.

    Without such rows the model knows no language and predicts ``und``. More than
    ``MAX_LANGUAGES`` languages raise an error.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    named = sums.where("bucket = -1").select("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(named) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = sums.toArrow()
    langs = sorted(r.lang for r in named)
    place = {lang: i for i, lang in enumerate(langs)}
    column = np.array([place[x] for x in table["lang"].to_pylist()], np.int64)
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    counts, texts = np.full((BUCKETS, len(langs)), smoothing), np.zeros(len(langs))
    counts[bucket[bucket >= 0], column[bucket >= 0]] += n[bucket >= 0]
    texts[column[bucket < 0]] = n[bucket < 0]
    weights = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    return LanguageModel(tuple(langs), np.log(texts / max(texts.sum(), 1)), weights)


def identify(df: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Column of structs (lang, score) for ``text``, with ``model`` broadcast to the tasks of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
