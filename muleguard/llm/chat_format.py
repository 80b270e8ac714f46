r"""Renders chat turns as one training text that can be read back exactly.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Every rendered turn is parsed again and compared with its source. Where
the two differ, because a text holds marks of the template, which the parser
takes for its own wherever they stand, a backslash is put into everything that
looks like a mark (``<|`` becomes ``<\|``, ``<\|`` becomes
``<\\|``), which the parser takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muleguard.llm.tables import fresh_name

START, END = "<|im_start|>", "<|im_end|>"
#: No role or text holds a mark as it is: a tokenizer would read it as the end or start of a turn.
UNMARKED = r"<(?!\|im_(?:start|end)\|>)"
TURN = re.compile(rf"{re.escape(START)}((?:[^<\n]++|{UNMARKED})*+)\n((?:[^<]++|{UNMARKED})*+){re.escape(END)}\n")
#: The role whose texts count in the training loss.
LEARNED = "assistant"

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text; anything but whole turns is an error."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str | None, text: str | None) -> str:
    """One turn; null counts as empty. Only what would not be read back is escaped."""
    role, text = role or "", text or ""
    for r, t in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        formatted = f"{START}{r}\n{t}{END}\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            continue
    raise ValueError("the turn cannot be read back")


def format_turns(turns: DataFrame, into: str = "formatted") -> DataFrame:
    """Adds each turn's part of the formatted conversation; the parts in turn order are the whole."""
    @F.pandas_udf("string")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(roles, texts)], dtype=object)
    return turns.withColumn(into, formatted("role", "text"))


class Digest:
    """What is read back from one conversation, taken in turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            if role == LEARNED:
                self.loss_chars += len(text)
                self.loss.update(text.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in DIGESTS.split(", ")]
    now = None
    for frame in frames:
        done = []
        for conv_id, formatted in zip(frame.conv_id, frame.formatted):
            if now is None or conv_id != now.conv_id:
                done += [now.row()] if now else []
                now = Digest(conv_id)
            now.add(formatted)
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.row()], columns=columns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text), read back from its formatted text.

    Rows are taken by turn, a missing turn first, and equal turns by role and
    text. A conversation streams through its task, so its length does not
    matter for memory. Rows without conv_id belong to none and are left out.
    """
    order = fresh_name(turns, "turn_text")
    parts = format_turns(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")).withColumnRenamed("text", order)
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", order)
    return ordered.select("conv_id", "formatted").mapInPandas(_digests, DIGESTS)
