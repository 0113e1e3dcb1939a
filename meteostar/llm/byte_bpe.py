"""Byte-level BPE whose pieces are found by scans over arrays of characters.

A small automaton tells where a text splits into words, numbers, marks and gaps.
What a stretch of characters does to its states is a function, and functions can be
composed in any grouping. So all blocks of a batch of texts are scanned side by side,
and the state in front of every character follows from the functions before it.
Each piece is then merged pair by pair, once for each different piece, and the byte
offset of every token is kept, so that decoding puts tokens straight into place.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import add_fields, text_udf

#: What a character is: letters (those that end a contraction apart), numbers, marks, and white space
#: by what follows it. A space before a word belongs to the word; another last character of a gap stands alone.
LETTER, SHORT_ENDING, LONG_ENDING, NUMBER, MARK, QUOTE, LEAD, LONE, GAP = KINDS = tuple(range(9))
#: What the text in front is: nothing open, a word, a number, marks, a quote that may start a contraction,
#: the first of its two letters, a space that leads what follows, a gap.
NEW, WORD, DIGITS, MARKS, QUOTED, ENDING, LED, BLANK = STATES = tuple(range(8))
#: Characters of a batch that are scanned one after the other; blocks of so many go side by side.
BLOCK = 256
#: Pieces whose tokens are remembered, and the longest of them in bytes.
REMEMBERED, LONGEST = 300_000, 64


def transition(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if kind in (LETTER, SHORT_ENDING, LONG_ENDING):
        if state == ENDING or state == QUOTED and kind == SHORT_ENDING:
            return NEW, False
        if state == QUOTED and kind == LONG_ENDING:
            return ENDING, False
        return WORD, state not in (WORD, LED)
    if kind == NUMBER:
        return DIGITS, state not in (DIGITS, LED)
    if kind in (MARK, QUOTE):
        goes_on = state in (MARKS, QUOTED, LED)
        return (MARKS if goes_on or kind == MARK else QUOTED), not goes_on
    if kind == GAP:
        return BLANK, state != BLANK
    return (LED if kind == LEAD else NEW), True


class Splitter:
    """Finds where the pieces of texts start."""

    def __init__(self, classes: np.ndarray):
        """`classes` has LETTER, NUMBER, MARK, QUOTE, LEAD (the space) or LONE (other white space) for each code point."""
        self.classes = classes
        moves = {kind: tuple(transition(state, kind)[0] for state in STATES) for kind in KINDS}
        self.begins = np.array([[transition(state, kind)[1] for kind in KINDS] for state in STATES])
        # All functions that stretches of characters can be, with the numbers of their compositions.
        known = {STATES: 0, (NEW,) * len(STATES): 1}
        functions = [*known]
        for f in functions:
            for g in (*moves.values(), (NEW,) * len(STATES)):
                if (both := tuple(g[s] for s in f)) not in known:
                    known[both] = len(functions)
                    functions.append(both)
        self.maps = np.array(functions, np.uint8)
        self.then = np.empty((len(functions), len(functions)), np.uint16)
        for (i, f), (j, g) in product(enumerate(functions), repeat=2):
            self.then[i, j] = known[tuple(g[s] for s in f)]
        self.of_kind = np.array([known[moves[kind]] for kind in KINDS], np.uint16)

    def kinds(self, points: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """The kind of each code point; `lasts` are the places of the texts' last ones."""
        kinds = self.classes[points]
        blank = kinds >= LEAD
        within = np.append(blank[1:], True)  # more white space, or the end, comes next
        within[lasts] = True
        kinds[blank & within] = GAP
        after = np.setdiff1d(np.flatnonzero(kinds == QUOTE), lasts) + 1
        own, following = points[after], np.append(points, 0)[after + 1]
        following[np.isin(after, lasts)] = 0
        kinds[after[np.isin(own, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        for first, second in ("re", "ve", "ll"):
            kinds[after[(own == ord(first)) & (following == ord(second))]] = LONG_ENDING
        return kinds

    def starts(self, points: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Places where a piece starts, of all texts' code points in a row."""
        kinds = self.kinds(points, lasts)
        steps = np.zeros(-(-len(points) // BLOCK) * BLOCK, np.uint16)  # 0 changes nothing
        steps[: len(points)] = self.of_kind[kinds]
        steps[firsts] = self.then[1, steps[firsts]]  # forgets the text before
        steps = np.ascontiguousarray(steps.reshape(-1, BLOCK).T)
        so_far, before = np.zeros(steps.shape[1], np.uint16), np.empty_like(steps)
        for t, step in enumerate(steps):
            before[t] = so_far
            so_far = self.then[so_far, step]
        entered, state = np.empty(steps.shape[1], np.uint8), NEW
        for block, function in enumerate(so_far.tolist()):
            entered[block] = state
            state = self.maps[function, state]
        states = self.maps[before, entered].T.ravel()[: len(points)]
        states[firsts] = NEW
        return np.flatnonzero(self.begins[states, kinds])


def character_classes() -> np.ndarray:
    """Classes of all code points, as the installed tiktoken's Unicode tables have them."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, MARK, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", LONE)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy(every)
        classes[np.frombuffer(found.astype(np.uint8).tobytes().decode().encode("utf-32-le"), np.uint32)] = kind
    classes[ord("'")], classes[ord(" ")] = QUOTE, LEAD
    return classes


class Merged(dict):
    """Tokens by piece; pairs of a piece are merged when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: bytes) -> list[int]:
        found = self.whole.encode_ordinary(piece.decode())
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


@dataclass
class Tokens:
    """Tokens of several texts in a row: `ends` has the number of tokens up to each text's end, `offsets` each token's byte in its text."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class ByteCodec:
    """Encodes and decodes by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray | None = None):
        self.ranks = ranks
        self.classes = character_classes() if classes is None else classes

    @classmethod
    def from_file(cls, text: str) -> ByteCodec:
        """From lines of a token in base 64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())})

    def __reduce__(self):
        return ByteCodec, (self.ranks, self.classes)

    @cached_property
    def splitter(self) -> Splitter:
        return Splitter(self.classes)

    @cached_property
    def merged(self) -> Merged:
        return Merged(self.ranks)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, with the start and length of each by id."""
        size = max(self.ranks.values(), default=-1) + 1
        by_id: list[bytes] = [b""] * size
        for token, i in self.ranks.items():
            by_id[i] = token
        lengths = np.fromiter(map(len, by_id), np.int64, size)
        return np.frombuffer(b"".join(by_id), np.uint8), np.cumsum(lengths) - lengths, lengths

    def pieces(self, texts: list[str]) -> tuple[list[bytes], np.ndarray]:
        """The pieces of all texts in a row, and the number of pieces up to each text's end."""
        data = "".join(texts)
        points = np.frombuffer(data.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        firsts = (ends - [len(t) for t in texts])[[bool(t) for t in texts]].astype(np.int64)
        if not len(points):
            return [], np.zeros(len(texts), np.int64)
        starts = self.splitter.starts(points, firsts, np.append(firsts[1:], len(points)) - 1)
        encoded = data.encode()
        places = starts
        if len(encoded) > len(points):
            widths = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
            places = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
        cuts = [*places.tolist(), len(encoded)]
        return [encoded[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], np.searchsorted(starts, ends)

    def encode(self, texts: list[str]) -> Tokens:
        pieces, piece_ends = self.pieces(texts)
        found = list(map(self.merged.__getitem__, pieces))
        counts = np.cumsum([0, *map(len, found)])
        ids, ends = np.fromiter(chain.from_iterable(found), np.int32, counts[-1]), counts[piece_ends]
        after = np.append(0, np.cumsum(self._table[2][ids]))  # bytes up to each token
        begun = after[np.append(0, ends)[:-1]]  # and up to each text
        return Tokens(ids, after[:-1] - np.repeat(begun, np.diff(ends, prepend=0)), ends)

    def decode(self, tokens: Tokens) -> list[bytes]:
        """The bytes of each text, every token's put where its offset says."""
        flat, begin, lengths = self._table
        sizes = lengths[tokens.ids]
        after = np.append(0, np.cumsum(sizes))
        cuts = np.append(0, after[tokens.ends])
        starts = np.repeat(cuts[:-1], np.diff(tokens.ends, prepend=0)) + tokens.offsets
        out = np.empty(after[-1], np.uint8)
        within = np.arange(after[-1]) - np.repeat(after[:-1], sizes)
        out[np.repeat(starts, sizes) + within] = flat[np.repeat(begin[tokens.ids], sizes) + within]
        whole = out.tobytes()
        return [whole[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]


def encode_bytes(rows: DataFrame, codec: ByteCodec, text: str = "text") -> DataFrame:
    """The rows with `ids`, `offsets` (byte of the text at which each token starts) and `decoded` (the bytes they give back).

    The text column is dropped. A null text is taken as empty: no tokens, and no bytes.
    """
    shared = rows.sparkSession.sparkContext.broadcast(codec)

    def batch_function():
        own = shared.value

        def encode(texts: list) -> list[pa.Array]:
            found = own.encode([t or "" for t in texts])
            ends = pa.array(np.append(0, found.ends).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (found.ids, found.offsets)]
            return [*lists, pa.array(own.decode(found), pa.binary())]

        return encode

    fields = "ids array<int>, offsets array<int>, decoded binary"
    return add_fields(rows, text_udf(fields, batch_function)(F.col(f"`{text}`")), text)
