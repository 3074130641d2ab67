"""Conversations as training text with a loss mask, and back.

A template says for each role which strings stand around its text, whether the
text bears loss, and which roles may follow.  Formatting runs as a state
machine over a conversation's turns: the state is the last role, and a turn
that may not follow it is marked.  Control strings inside a text are escaped,
so a text can't end its own turn and everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Role:
    before: str
    after: str
    bears_loss: bool
    next_roles: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Roles by name.  A role without an entry is written with its name between
    ``other``'s first two strings, before its text and ``other``'s third."""

    roles: dict[str, Role]
    first_roles: tuple[str, ...]
    last_roles: tuple[str, ...]
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>\n", "\n<</TEXT>>\n")
    escape: str = "\\"
    patterns: dict[str, re.Pattern] = field(init=False, repr=False)

    def __post_init__(self):
        marks = {m.strip() for r in self.roles.values() for m in (r.before, r.after)} | {m.strip() for m in self.other}
        controls = "|".join(re.escape(m) for m in sorted(marks, key=len, reverse=True))
        turns = [f"{re.escape(r.before)}(?P<text{i}>.*?){re.escape(r.after)}" for i, r in enumerate(self.roles.values())]
        a, b, c = map(re.escape, self.other)
        turns.append(f"{a}(?P<role>.*?){b}(?P<other>.*?){c}")
        object.__setattr__(self, "patterns", {
            "hide": re.compile(f"{re.escape(self.escape)}|{controls}"),
            "show": re.compile(f"{re.escape(self.escape)}(.)", re.S),
            "turn": re.compile("|".join(turns), re.S)})

    def hide(self, text: str) -> str:
        """Double every escape character, and put one and a dash inside control strings."""
        return self.patterns["hide"].sub(
            lambda m: self.escape * 2 if m[0] == self.escape else f"{m[0][0]}{self.escape}-{m[0][1:]}", text)

    def show(self, text: str) -> str:
        return self.patterns["show"].sub(lambda m: "" if m[1] == "-" else m[1], text)

    def allows(self, state: str, role: str) -> bool:
        after = self.first_roles if state == START else self.roles[state].next_roles if state in self.roles else ()
        return role in after

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The texts of one turn with their loss flags."""
        known = self.roles.get(role)
        if known:
            return [(known.before, False), (self.hide(text), known.bears_loss), (known.after, False)]
        return [(self.other[0] + self.hide(role) + self.other[1], False), (self.hide(text), False), (self.other[2], False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        names, out = list(self.roles), []
        for m in self.patterns["turn"].finditer(formatted):
            if m["role"] is not None:
                out.append((self.show(m["role"]), self.show(m["other"])))
            else:
                at = next(i for i in range(len(names)) if m[f"text{i}"] is not None)
                out.append((names[at], self.show(m[f"text{at}"])))
        return out


INSTRUCTION = Template(
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n", False, ("user",)),
        "user": Role("[INST] ", " [/INST]\n", False, ("assistant",)),
        "assistant": Role("<s>", "</s>\n", True, ("user",)),
    },
    first_roles=("system", "user"), last_roles=("assistant",))


def _in_order(turns: DataFrame, *order: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), one row for each.

    Returns conv_id, position in the conversation, role, in_order (whether the
    template allows the role there) and segments: texts in order, each with its
    loss flag.  A conversation's training text is that of its segments joined.

    Turns go through a task one after another, so a conversation of any length
    is never held as a whole.  Null roles and texts count as empty, rows
    without conv_id form one conversation, and repeated rows are repeated turns.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, position, state = object(), 0, START
        for frame in frames:
            out = []
            for conv_id, role, text in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None),
                                           frame["role"], frame["text"]):
                if conv_id != conv:
                    conv, position, state = conv_id, 0, START
                parts = [{"text": t, "bears_loss": loss} for t, loss in template.segments(role, text)]
                out.append((conv_id, position, role, template.allows(state, role), parts))
                position, state = position + 1, role or None
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "in_order", "segments"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _in_order(rows, "turn", "role", "text").mapInPandas(
        run, "conv_id long, position long, role string, in_order boolean, "
             "segments array<struct<text:string,bears_loss:boolean>>")


def read_back(formatted: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """Read conversations back from their segments and summarise each.

    Returns conv_id, n_turns, turns_sha256 (over role, line end, text, line end
    of each turn), loss_chars and loss_sha256 (of all texts that bear loss, as
    they were before escaping), formatted_chars, and valid: whether all turns
    are in order and the last one may end a conversation.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None

        def summary() -> tuple:
            return (now["id"], now["turns"], now["all"].hexdigest(), now["loss_chars"], now["loss"].hexdigest(),
                    now["chars"], now["ordered"] and now["role"] in template.last_roles)

        for frame in frames:
            out = []
            for conv_id, in_order, segments in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None),
                                                   frame["in_order"], frame["segments"]):
                if now is None or conv_id != now["id"]:
                    if now:
                        out.append(summary())
                    now = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(),
                           "loss_chars": 0, "chars": 0, "ordered": True, "role": ""}
                whole = "".join(s["text"] for s in segments)
                for role, text in template.parse(whole):
                    now["all"].update(f"{role}\n{text}\n".encode())
                    now["turns"] += 1
                    now["role"] = role
                for text in (template.show(s["text"]) for s in segments if s["bears_loss"]):
                    now["loss"].update(text.encode())
                    now["loss_chars"] += len(text)
                now["chars"] += len(whole)
                now["ordered"] &= bool(in_order)
            yield pd.DataFrame(out, columns=COLUMNS)
        if now:
            yield pd.DataFrame([summary()], columns=COLUMNS)

    return _in_order(formatted, "position").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, valid boolean")


COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
