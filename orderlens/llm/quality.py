"""Quality rules whose cutoffs keep a stated promise towards good documents.

Each document has a few signals of junk: the share of symbol characters, of
repeated lines and of repeated passages. A stratum (language) has one rule: cutoffs
for some signals, of which a document may exceed none. A rule may be used only if
labelled documents show, by an exact binomial test, that it rejects at most
``max_rejected`` of the good ones. With probability 1 - ``error`` no stratum's rule
breaks the promise.

Rules are tried from the loosest to the strictest, up to the first that fails, so
they need not share the error probability. Only bad documents decide which signal
comes first. A stratum that is through leaves its share to the others (Holm); when
all are through, the next signal is added. A part of ``error`` is spared for trying
every possible rule, so that strata with many labels don't depend on the sequence.
Among the rules that pass, the one that best parts bad from good is taken.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_right

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Junk signals, each a share from 0 to 1.
SIGNALS = ("symbol_share", "line_share", "repeat_share")
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
#: Part of the error probability that is spared for trying all rules.
SPARED = 0.1


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def measure(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` with word counts and signals of the whole text.

    Words are what stands between ASCII white space. ``n_repeat_words`` counts the
    words inside 8-word windows that the text has twice or more. Null and empty
    texts have no words and zero signals. A text is measured by itself, in one row.
    """
    kept = F.struct(*keep).alias("kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.transform(F.filter(F.split(text, BLANKS), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANK_CHARS, "") != "")
    split = docs.select(
        kept,
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.translate(text, BLANK_CHARS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    window = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    windows = split.select(
        "kept",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, window).alias("windows"),
    )
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.withColumn("placed", F.when(repeated, placed)).drop("windows")

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x["h"] == F.get("placed", other)["h"], F.lit(False))

    twice = F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    found = ordered.withColumn("found", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("placed")
    width = F.transform("found", lambda i, k: F.least(F.coalesce(F.get("found", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
    counted = found.withColumn("n_repeat_words", F.coalesce(F.aggregate(width, F.lit(0), lambda a, b: a + b), F.lit(0)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select(
        "kept.*",
        *[F.col(c).cast("long").alias(c) for c in counts],
        _share("n_symbols", "word_chars").alias("symbol_share"),
        _share("n_dup_lines", "n_lines").alias("line_share"),
        _share("n_repeat_words", "n_words").alias("repeat_share"),
    )


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws of chance ``p``."""
    if k >= n:
        return 1.0
    if k >= n * p:
        return 1.0 - binomial_tail(n - k - 1, n, 1 - p)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _stricter(caught: np.ndarray, rule: tuple[int, ...]) -> list[tuple[int, ...]]:
    """``rule`` with falling cutoffs for one more signal, as far as they catch more bad documents."""
    def lowered(signal: int, at: int) -> tuple[int, ...]:
        return (*rule[:signal], at, *rule[signal + 1 :])

    unused = [k for k, at in enumerate(rule) if at == len(CUTOFFS)]
    signal = max(unused, key=lambda k: caught[lowered(k, 0)])
    steps = [rule]
    for at in reversed(range(len(CUTOFFS))):
        if caught[lowered(signal, at)] > caught[steps[-1]]:
            steps.append(lowered(signal, at))
    return steps[1:]


def safe_cutoffs(
    labelled: DataFrame, stratum: str, good: str, max_rejected: float = 0.01, error: float = 0.05
) -> dict[tuple[str | None, str], float]:
    """Cutoff by stratum and signal, from signals of ``labelled`` with a boolean column ``good``.

    Only counts by stratum and exceeded cutoffs reach the driver. Rows with a null
    label don't count, but make their stratum known: strata with too few good
    documents for any promise have no cutoff, and a warning names them.
    """
    exceeded = [sum((F.col(s) > c).cast("int") for c in CUTOFFS).alias(f"exceeded_{s}") for s in SIGNALS]
    rows = labelled.groupBy(F.col(stratum), F.col(good), *exceeded).agg(F.count(F.lit(1))).collect()
    size = (len(CUTOFFS) + 1,) * len(SIGNALS)
    # A rule is a place in these arrays: the number of each signal's cutoff, the last one for none.
    lost, caught = ({r[0]: np.zeros(size, np.int64) for r in rows} for _ in range(2))
    for name, is_good, *at, n in rows:
        if is_good is not None:
            (lost if is_good else caught)[name][tuple(at)] += n
    n_good, n_bad = ({name: int(t.sum()) for name, t in tables.items()} for tables in (lost, caught))
    for tables in (lost, caught):
        for name, table in tables.items():
            kept = table
            for axis in range(len(SIGNALS)):
                kept = kept.cumsum(axis)
            tables[name] = table.sum() - kept

    in_turn = (1 - SPARED) * error
    none = tuple(n - 1 for n in size)
    passed = {name: [none] for name, n in n_good.items() if (1 - max_rejected) ** n <= in_turn}
    if few := {name: n for name, n in n_good.items() if name not in passed}:
        logging.getLogger(__name__).warning("No quality rule for lack of good labelled documents: %s", few)
    for _ in SIGNALS:
        waiting = {name: _stricter(caught[name], rules[-1]) for name, rules in passed.items()}
        while waiting:
            share = in_turn / len(waiting)
            for name, steps in waiting.items():
                while steps and binomial_tail(int(lost[name][steps[0]]), n_good[name], max_rejected) <= share:
                    passed[name].append(steps.pop(0))
            if all(waiting.values()):
                break
            waiting = {name: steps for name, steps in waiting.items() if steps}
        if waiting:
            break

    out = {}
    for name, rules in passed.items():
        share = SPARED * error / (len(passed) * math.prod(size))
        usable = lost[name] < bisect_right(range(n_good[name]), share, key=lambda k: binomial_tail(k, n_good[name], max_rejected))
        usable[tuple(zip(*rules, strict=True))] = True
        gain = caught[name] * n_good[name] - lost[name] * n_bad[name]
        best = max(map(tuple, np.argwhere(usable)), key=lambda rule: (gain[rule], sum(rule)))
        out |= {(name, signal): CUTOFFS[at] for signal, at in zip(SIGNALS, best, strict=True) if at < len(CUTOFFS)}
    return out


def passes(cutoffs: dict[tuple[str | None, str], float], stratum: str) -> Column:
    """Whether a measured row breaks none of the rules for its stratum."""
    rejected = F.lit(False)
    for (name, signal), cutoff in cutoffs.items():
        rejected |= F.col(stratum).eqNullSafe(F.lit(name)) & (F.col(signal) > cutoff)
    return ~rejected
