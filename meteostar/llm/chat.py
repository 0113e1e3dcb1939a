"""Chat formatting with typed content parts.

A message holds text, image, audio and document parts. A visitor flattens them
into one string with a numbered placeholder for each attachment, and records
what the placeholders stand for and how many tokens they expand to. The string
can be read back: control strings inside texts are escaped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import text_udf

#: A turn is ROLE role BODY parts END; an attachment inside it is ATTACHED number END_ATTACHED.
ROLE, BODY, END, ATTACHED, END_ATTACHED = "<|role|>", "<|body|>", "<|end|>", "<|attached|>", "<|at|>"
#: Tokens of an attachment without a size of its own, by type.
TOKENS = {"image": 256, "audio": 50, "document": 500}

ATTACHMENT = "struct<number: int, type: string, uri: string, tokens: long>"


def escape(text: str) -> str:
    """The text with a backslash put into each `<|`, and one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@dataclass
class Flattener:
    """Visits the parts of a conversation in order and writes its formatted text."""

    written: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    loss: list[dict] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: list[dict]) -> None:
        self.write(ROLE + escape(role) + BODY)
        for is_text, run in groupby(parts, lambda part: part["type"] in (None, "text")):
            if is_text:
                self.text("".join(part["text"] or "" for part in run), role == "assistant")
            else:
                for part in run:
                    self.attachment(part)
        self.write(END)

    def text(self, text: str, learned: bool) -> None:
        """Neighbouring text parts come as one text, since a control string could lie across two."""
        start = self.length
        self.write(escape(text))
        if learned:
            self.loss.append({"start": start, "end": self.length})

    def attachment(self, part: dict) -> None:
        number = len(self.attachments) + 1
        tokens = part["tokens"] if part["tokens"] is not None else TOKENS.get(part["type"], 0)
        self.attachments.append({"number": number, "type": part["type"], "uri": part["uri"], "tokens": tokens})
        self.write(f"{ATTACHED}{number}{END_ATTACHED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation; placeholders stay out of the text."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, body = turn.removeprefix(ROLE).split(BODY)
        body = re.sub(f"{re.escape(ATTACHED)}[0-9]+{re.escape(END_ATTACHED)}", "\0<|\0", body)
        turns.append((unescape(role), "".join(map(unescape, body.split("\0<|\0")))))
    return turns


def text_part(text: Column) -> Column:
    """Content of one text part; null is taken as an empty text."""
    null = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), null.cast("string").alias("uri"), null.cast("long").alias("tokens"))
    return F.array(part)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conv_id of (conv_id, turn, role, parts), with turns in order.

    formatted        the conversation as one string
    loss             (start, end) of each assistant text in it, in characters
    attachments      number, type, uri and tokens of every placeholder
    expanded_tokens  tokens that all attachments take

    Rows of equal turn are put in the order of role, then content. A null role
    is an empty one; messages without parts have an empty body; rows with a null
    conv_id form one conversation. Unknown part types are attachments.
    """

    def batch_function():
        spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        found = pa.list_(pa.struct({"number": pa.int32(), "type": pa.string(), "uri": pa.string(), "tokens": pa.int64()}))

        def flatten(conversations: list[list[dict]]) -> list[pa.Array]:
            done = []
            for messages in conversations:
                done.append(Flattener())
                for message in messages:
                    done[-1].turn(message["role"] or "", message["parts"] or [])
            return [
                pa.array(["".join(f.written) for f in done], pa.string()),
                pa.array([f.loss for f in done], spans),
                pa.array([f.attachments for f in done], found),
                pa.array([sum(a["tokens"] for a in f.attachments) for f in done], pa.int64()),
            ]

        return flatten

    fields = f"formatted string, loss array<struct<start: long, end: long>>, attachments array<{ATTACHMENT}>, expanded_tokens long"
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return turns.select("conv_id", text_udf(fields, batch_function)(F.col("turns")).alias("f")).select("conv_id", "f.*")


def read_back(conversations: DataFrame) -> DataFrame:
    """conv_id, `turns` (role and text each), `learned` (all text under the loss mask) and the formatted length.

    Everything comes out of the formatted string and its mask.
    """

    def batch_function():
        kind = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

        def read(rows: list[dict]) -> list[pa.Array]:
            turns = [[{"role": r, "text": t} for r, t in read_turns(row["formatted"])] for row in rows]
            learned = ["".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss"]) for row in rows]
            return [pa.array(turns, kind), pa.array(learned, pa.string()), pa.array([len(row["formatted"]) for row in rows], pa.int64())]

        return read

    fields = "turns array<struct<role: string, text: string>>, learned string, formatted_chars long"
    read = text_udf(fields, batch_function)(F.struct("formatted", "loss"))
    return conversations.select("conv_id", read.alias("r")).select("conv_id", "r.*")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Digests of what formatted conversations of (conv_id, turn, role, text) hold when read back."""
    parts = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_back(format_conversations(parts))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
