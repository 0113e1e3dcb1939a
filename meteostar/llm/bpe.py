"""Byte-level BPE encoding and decoding, with long texts put together from parts.

Texts of ordinary length are encoded where they lie. A long text is cut into
parts that different tasks encode, and the parts are then joined in pairs. A
cut in front of a space after a word never splits a token. Where a text offers
none, because one run of characters goes on, the cut falls inside a token and
the join encodes a growing window around it again, until the window agrees with
the tokens on both of its sides.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostar.llm.common import add_fields, text_udf

#: How a text splits into the pieces that are merged on their own, as published for this vocabulary family.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters than LONG are cut into parts of about PART characters.
LONG, PART = 65_536, 16_384


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the characters from
    code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with the vocabulary of a `tokenizers` JSON file, given as text."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    def __reduce__(self):
        return Codec, (self.vocabulary,)

    @cached_property
    def _parts(self) -> tuple[dict[bytes, int], dict[str, int]]:
        file = json.loads(self.vocabulary)
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items()}
        special = {x["content"]: x["id"] for x in file["added_tokens"]}
        return {token: i for token, i in ranks.items() if i not in special.values()}, special

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        ranks, special = self._parts
        return tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _piece_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self._parts[0], special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        """The bytes of each token id."""
        ranks, special = self._parts
        return {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}

    @property
    def special_tokens(self) -> list[str]:
        return list(self._parts[1])

    def encode(self, text: str) -> np.ndarray:
        return self._encoder.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def encode_piece(self, data: bytes) -> np.ndarray:
        """Tokens of bytes that belong to one piece and are merged as a whole."""
        return np.array(self._piece_encoder._encode_single_piece(data), np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of two neighbouring parts of one piece, from the tokens of each.

        The window around the join grows until its first token is the one that
        `left` has there and its last token the one of `right`. Every pair of
        neighbouring tokens is then one that merging leaves apart, which makes
        the whole sequence the encoding of the piece.
        """
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            window = self.encode_piece(b"".join(map(self.tokens.__getitem__, [*a.tolist(), *b.tolist()])))
            starts = size >= len(left) or (len(window) > 1 and window[0] == a[0])
            ends = size >= len(right) or (len(window) > 1 and window[-1] == b[-1])
            if starts and ends:
                return np.concatenate([left[:-size], window, right[size:]])
            size *= 2

    def join_all(self, parts: list[tuple[bool, np.ndarray]]) -> np.ndarray:
        """Tokens of all parts in order; True marks a part that continues the piece before it."""
        pieces: list[list[np.ndarray]] = []
        for goes_on, ids in parts:
            if goes_on:
                pieces[-1].append(ids)
            else:
                pieces.append([ids])
        return np.concatenate([np.zeros(0, np.int32), *map(self._join_piece, pieces)])

    def _join_piece(self, parts: list[np.ndarray]) -> np.ndarray:
        """Joins neighbours in pairs, and the results in pairs again, until one is left."""
        while len(parts) > 1:
            odd = parts[-1:] if len(parts) % 2 else []
            parts = [self.join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)] + odd
        return parts[0]


def cut(text: str, special: list[str], part: int = PART) -> list[tuple[bool, bool, bytes]]:
    """The parts of a text as (is a piece, continues the piece before it, bytes).

    Ordinary parts end before a space or a line break that follows a word. A
    stretch without such an end is split into its pieces, and a piece of more
    than `part` bytes into parts that continue each other.
    """
    parts: list[tuple[bool, bool, bytes]] = []
    end_of_word = re.compile(r"(?<=\w)(?=[ \n])")
    start = 0
    while start < len(text):
        end = end_of_word.search(text, start + part)
        end = end.start() if end else len(text)
        if end - start <= 4 * part:
            parts.append((False, False, text[start:end].encode()))
        else:
            for stretch in re.split("|".join(f"({re.escape(s)})" for s in special) or "(?!)", text[start:end]):
                parts += [(False, False, stretch.encode())] if stretch in special else _pieces(stretch or "", part)
        start = end
    return parts


def _pieces(stretch: str, part: int) -> list[tuple[bool, bool, bytes]]:
    """Parts of a stretch without spaces: runs of short pieces together, long pieces cut."""
    from tokenizers.pre_tokenizers import ByteLevel

    parts: list[tuple[bool, bool, bytes]] = []
    for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(stretch):
        data = stretch[start:end].encode()
        parts += [(True, at > 0, data[at : at + part]) for at in range(0, len(data), part)]
    return parts


def encode_texts(rows: DataFrame, codec: Codec, text: str = "text", long: int = LONG) -> DataFrame:
    """The rows with `ids` (tokens of the whole text) and `decoded` (the text they give back).

    The text column is dropped. A null text is taken as empty: no ids, and an
    empty string. Texts of over `long` characters are encoded in parts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(codec)

    def batch_function():
        own = shared.value

        def encode(texts):
            ids = [own.encode(t or "") for t in texts]
            return [_lists(ids), pa.array([own.decode(i.tolist()) for i in ids])]

        return encode

    value = F.col(f"`{text}`")
    is_long = F.coalesce(F.length(value) > long, F.lit(False))
    short = add_fields(rows.where(~is_long), text_udf("ids array<int>, decoded string", batch_function)(value), text)
    keyed = rows.where(is_long).withColumn("_text", F.sha2(value, 256))
    whole = _encode_long(keyed.select("_text", value.alias("text")).dropDuplicates(["_text"]), shared)
    other = keyed.drop(text, "ids", "decoded").join(whole, "_text").drop("_text")
    return short.unionByName(other)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]), pa.int32()))


def _encode_long(texts: DataFrame, shared) -> DataFrame:
    """_text, ids, decoded for rows of (_text, text): cut, encode the parts anywhere, join by text."""

    def cut_text() -> Column:
        def batch_function():
            special = shared.value.special_tokens
            kind = pa.list_(pa.struct({"is_piece": pa.bool_(), "goes_on": pa.bool_(), "data": pa.binary()}))
            names = ("is_piece", "goes_on", "data")
            return lambda values: [pa.array([[dict(zip(names, p, strict=True)) for p in cut(v, special)] for v in values], kind)]

        return text_udf("parts array<struct<is_piece boolean, goes_on boolean, data binary>>", batch_function)(F.col("text"))["parts"]

    def encode_part() -> Column:
        def batch_function():
            own = shared.value
            return lambda parts: [_lists([own.encode_piece(p["data"]) if p["is_piece"] else own.encode(p["data"].decode()) for p in parts])]

        return text_udf("ids array<int>", batch_function)(F.struct("is_piece", "data"))["ids"]

    parts = texts.select("_text", F.posexplode(cut_text()).alias("at", "part")).select("_text", "at", "part.*")
    encoded = parts.repartition("_text", "at").select("_text", "at", "goes_on", encode_part().alias("ids"))

    def join_parts(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        ids = shared.value.join_all(
            [(on, np.array(part, np.int32)) for on, part in zip(group["goes_on"].to_pylist(), group["ids"].to_pylist(), strict=True)]
        )
        return pa.table({"_text": group["_text"][:1], "ids": _lists([ids]), "decoded": [shared.value.decode(ids.tolist())]})

    kind = T.StructType.fromDDL("_text string, ids array<int>, decoded string")
    return encoded.groupBy("_text").applyInArrow(join_parts, kind)
