"""Conversations as training text, in a form that always parses back to the same turns.

A turn is written between control strings, its role on the first line. Text
that holds control strings itself would change the meaning of what follows, so
every rendered turn is parsed again and compared with its source; where they
differ, the conflicting content is escaped and the turn is tried anew. The
grammar has no place for a ``<|`` inside a role or a text, so none is ever left
there. Escaping puts a backslash into each ``<|``, and one more where there are
some already, so it can be undone exactly.

A conversation is cut between turns into parts of a bounded length and handled
as a stream, so one with very many turns needs no more memory than another.

Defined results: null roles and texts are empty; turns with the same number are
ordered by role and text, null numbers come first; repeated rows are repeated
turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>((?:[^\n<]|<(?!\|))*+)\n((?:[^<]|<(?!\|))*+)<\|im_end\|>\n")
PARTS = "conv_id long, part int, n_turns int, text string"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
PART_CHARS = 1 << 20


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    return escaped(role).replace("%", "%25").replace("\n", "%0A")


def unescaped_role(role: str) -> str:
    return unescaped(role.replace("%0A", "\n").replace("%25", "%"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text; anything between or around them is an error."""
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescaped_role(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def parses_to(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """The turn as it is if that parses back, else with its conflicts escaped."""
    shown = f"{START}{role}\n{text}{END}"
    if not parses_to(shown, role, text):
        shown = f"{START}{escaped_role(role)}\n{escaped(text)}{END}"
        if not parses_to(shown, role, text):
            raise AssertionError(f"a turn of role {role!r} cannot be written reversibly")
    return shown


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of all conversations (``conv_id``, ``turn``, ``role``, ``text``), see :data:`PARTS`.

    The parts of a conversation follow each other in one partition.
    """

    def render_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, part, shown, size = None, 0, [], 0

        def finished() -> tuple:
            return conversation, part, len(shown), "".join(shown)

        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if shown and (conv_id != conversation or size >= PART_CHARS):
                    rows.append(finished())
                    part, shown, size = part + 1 if conv_id == conversation else 0, [], 0
                conversation = conv_id
                shown.append(render(role or "", text or ""))
                size += len(shown[-1])
            yield pd.DataFrame(rows, columns=["conv_id", "part", "n_turns", "text"])
        if shown:
            yield pd.DataFrame([finished()], columns=["conv_id", "part", "n_turns", "text"])

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(render_parts, PARTS)


def conversation_digests(parts: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """What training would read from the formatted text, see :data:`DIGESTS`.

    Takes the partitions as :func:`format_conversations` leaves them. The loss
    covers the texts of ``loss_role``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in DIGESTS.split(", ")]
        conversation, counts = None, [0, 0, 0]
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def finished() -> tuple:
            return conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            rows = []
            for conv_id, part, text in zip(batch["conv_id"], batch["part"], batch["text"]):
                if part == 0:
                    if counts[0]:
                        rows.append(finished())
                    conversation, counts = conv_id, [0, 0, 0]
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                counts[2] += len(text)
                for role, said in parse(text):
                    counts[0] += 1
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if role == loss_role:
                        counts[1] += len(said)
                        loss.update(said.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(rows, columns=columns)
        if counts[0]:
            yield pd.DataFrame([finished()], columns=columns)

    return parts.mapInPandas(digest, DIGESTS)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads the turns and the trained text back from the result."""
    return conversation_digests(format_conversations(turns))
