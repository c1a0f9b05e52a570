"""Chat formatting: conversations become text segments that say what a model learns from.

A template declares the turn markers, which roles may follow each other and whose
texts count towards the loss. A finite-state machine over the roles checks the
order of the turns. Strings that control a model are escaped inside texts by a
backslash behind their first character, and ``parse`` takes it out again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers around a turn, the roles that may come next by state, and the roles to learn from.

    The state is the last role, ``start`` before the first one. ``reserved`` names
    more strings to escape, such as the markers of other formats.
    """

    opening: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last_roles: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def _controls(self, behind: str) -> str:
        """Pattern of the first character of each control string, with ``behind`` between it and the rest."""
        strings = (self.opening, self.middle, self.closing, *self.reserved)
        return "|".join(f"(?<={re.escape(s[0])}){behind}(?=\\\\*{re.escape(s[1:])})" for s in strings)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls(r"\\"), "")


def format_chats(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id") -> DataFrame:
    """(``id_col``, ``valid``, ``segments``) of each conversation in ``turns`` (id, turn, role, text).

    ``segments`` are structs (text, loss) whose texts in a row are the formatted
    conversation. ``valid`` tells whether the roles follow the template; other
    conversations are formatted as well.

    Null roles and texts are empty. Turns with equal numbers, repeated rows included,
    are all kept, ordered by role and text; null numbers come first. A conversation
    is one row of the result, so its text has to fit into one value.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    steps = [F.lit(f"{state}\n{role}") for state, roles in template.next_roles.items() for role in roles]

    def step(state: Column, turn: Column) -> Column:
        return F.when(F.concat_ws("\n", state, turn["role"]).isin(steps), turn["role"]).otherwise("")

    def segments(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.opening), template.escape(turn["role"]), F.lit(template.middle))
        learned = turn["role"].isin(*template.learned)
        return F.array(part(head, F.lit(False)), part(template.escape(turn["text"]), learned), part(F.lit(template.closing), F.lit(False)))

    return talks.select(
        id_col,
        F.aggregate("turns", F.lit("start"), step).isin(*template.last_roles).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_texts(segments: Column, template: Template = Template()) -> Column:
    """Array of the texts under the loss mask, as they were before escaping."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"]))


def parse(text: Column, template: Template = Template()) -> Column:
    """Array of structs (role, text) read back from a formatted conversation."""
    turns = F.split(text, re.escape(template.opening))

    def turn(part: Column) -> Column:
        sides = F.split(F.substring_index(part, template.closing, 1), re.escape(template.middle))
        return F.struct(template.unescape(sides[0]).alias("role"), template.unescape(sides[1]).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), turn)
