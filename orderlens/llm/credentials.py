"""Secret scans that link the parts of a credential: who signs in, with what, and where.

Patterns find candidate parts. Some are telling by themselves, such as an assigned
password. Weak ones, such as an account name or an address, are everyday text and are
reported only where the parts that complete them stand near. For this the text is cut
into cells as long as the reach. Each cell keeps the outermost parts of each role, and
a weak part is joined with the cells that its surroundings touch, so that the join
returns a few rows for each part, however many parts a text holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import materialise, numbered


@dataclass(frozen=True)
class Part:
    """A kind of credential part: its pattern, and the least length of ``group`` in a match.

    A part with ``needs`` is weak: it is reported only near parts of all these roles.
    """

    kind: str
    role: str
    pattern: str
    length: int
    group: int = 0
    needs: tuple[str, ...] = ()


#: Kinds in the order in which spans with one start are listed.
PARTS = (
    Part("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Part("access", "identifier", "AKIA[A-Z0-9]{12,}", 16),
    Part("hex", "secret", "[0-9a-f]{32,}", 32),
    Part("account", "identifier", r"""(?i)\b(user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 2, ("secret",)),
    Part("mail", "identifier", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 6, 0, ("secret",)),
    Part("key", "secret", r"(?<![A-Za-z0-9+/])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])(?=[^0-9]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 40, 0, ("identifier",)),
    Part("endpoint", "endpoint", r"""(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\x00-\x20"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b""", 7, 0, ("identifier", "secret")),
)
ROLES = ("identifier", "secret")
#: Characters between a weak part and the parts that complete it.
REACH = 200


def _sizes(text: Column, part: Part) -> Column:
    """Array of the matches of ``part``: characters before each one, in it, and in its telling group."""
    whole = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
    found = F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    return F.transform(
        F.slice(found, F.lit(1), F.size(whole)),
        lambda m: F.struct(F.lit(part.kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("value")),
    )


def _candidates(docs: DataFrame, row: str, text: Column, parts: tuple[Part, ...]) -> DataFrame:
    """(row, kind, start, stop) of every match that is long enough, in characters."""
    holds = {p.kind: text.contains("@") & text.rlike(p.pattern) if p.kind == "mail" else text.rlike(p.pattern) for p in parts}
    # Every weak part needs an identifier near it or is one, so other texts aren't searched for the rest.
    names = F.lit(False)
    for p in parts:
        if p.role == "identifier":
            names = names | holds[p.kind]
    found = [F.when(names & holds[p.kind] if p.needs else holds[p.kind], _sizes(text, p)) for p in parts]
    rows = docs.select(F.col(row).alias("row"), F.posexplode(F.flatten(F.array_compact(F.array(*found)))).alias("place", "match"))
    so_far = Window.partitionBy("row", "match.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    least = F.create_map(*[F.lit(x) for p in parts for x in (p.kind, p.length)])
    placed = rows.select("row", "match.kind", (stop - F.col("match.size")).alias("start"), stop.alias("stop"), "match.value")
    return placed.where(F.col("value") >= least[F.col("kind")]).drop("value")


def _completed(candidates: DataFrame, parts: tuple[Part, ...], reach: int) -> DataFrame:
    """The weak candidates that have all that they need within ``reach``."""
    of_role = {role: F.col("kind").isin([p.kind for p in parts if p.role == role]) for role in ROLES}
    outermost = [
        end.alias(f"{role}_{name}")
        for role, here in of_role.items()
        for name, end in (("first", F.min(F.when(here, F.col("start")))), ("last", F.max(F.when(here, F.col("stop")))))
    ]
    touched = F.explode(F.sequence(F.expr(f"start div {reach}"), F.expr(f"stop div {reach}")))
    cells = candidates.withColumn("cell", touched).groupBy("row", "cell").agg(*outermost)
    around = F.explode(F.sequence(F.expr(f"greatest(start - {reach}, 0) div {reach}"), F.expr(f"(stop + {reach}) div {reach}")))
    weak = candidates.where(F.col("kind").isin([p.kind for p in parts if p.needs])).withColumn("cell", around)
    near = [
        F.coalesce(F.bool_or((F.col(f"{role}_first") <= F.col("stop") + reach) & (F.col(f"{role}_last") >= F.col("start") - reach)), F.lit(False)).alias(role)
        for role in ROLES
    ]
    met = weak.join(cells, ["row", "cell"]).groupBy("row", "kind", "start", "stop").agg(*near)
    enough = F.lit(False)
    for p in parts:
        if p.needs:
            all_near = F.lit(True)
            for role in p.needs:
                all_near = all_near & F.col(role)
            enough = enough | ((F.col("kind") == p.kind) & all_near)
    return met.where(enough).select("row", "kind", "start", "stop")


def find_credentials(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: tuple[Part, ...] = PARTS, reach: int = REACH
) -> DataFrame:
    """(``id_col``, ``spans``) of each row of ``docs``: spans are structs (start, stop, kind, weak).

    Places count characters from 0, ``stop`` is the first one behind the part. Spans go by
    start, then by the order of ``parts``; those of different kinds may overlap. Matches of
    one kind don't: the leftmost one counts, also where it is then found too short.

    Null and empty texts have no spans. Rows with null or repeated ids are searched by
    themselves, and other columns are left out. All spans of a text have to fit into one value.
    """
    docs, row = numbered(docs.select(F.col(id_col), F.col(text_col).alias("text")), id_col)
    candidates = materialise(_candidates(docs, row, F.col("text"), parts), "credential-parts")
    telling = candidates.where(F.col("kind").isin([p.kind for p in parts if not p.needs]))
    reported = telling.withColumn("weak", F.lit(False)).unionByName(_completed(candidates, parts, reach).withColumn("weak", F.lit(True)))
    order = F.create_map(*[F.lit(x) for k, p in enumerate(parts) for x in (p.kind, k)])
    span = F.struct("start", order[F.col("kind")].alias("order"), "stop", "kind", "weak")
    spans = F.transform(F.array_sort(F.collect_list(span)), lambda s: F.struct(s["start"], s["stop"], s["kind"], s["weak"]))
    listed = reported.groupBy("row").agg(spans.alias("spans"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(row).alias("row")).join(listed, "row", "left")
    return rows.select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))
