"""Array-scan pre-tokenisation against the tokenizer library."""

import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meteostar.llm.bpe import PIECES
from meteostar.llm.byte_bpe import BLOCK, ByteCodec, encode_bytes

#: Made up to hit every rule of the split pattern.
BITS = ["'", "s", "t", "re", "ve", "ll", "l", "m", "d", " ", "\n", "\t", " ", "\x1c", "é", "1", "²", "!", "中", "😀", "S", "r", "e"]


@pytest.fixture(scope="module")
def codec():
    return ByteCodec.from_file(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("library", pat_str=PIECES, mergeable_ranks=codec.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(BITS), max_size=20).map("".join), max_size=6))
def test_tokens_equal_the_library(codec, library, texts):
    tokens = codec.encode(texts)
    ends = [0, *tokens.ends.tolist()]
    assert [tokens.ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(tokens) == [t.encode() for t in texts]


def test_every_character(codec, library):
    """Each code point beside a letter, so that its class shows."""
    text = "".join(f"a{chr(i)}" for i in range(0x30000) if not 0xD800 <= i < 0xE000)
    assert codec.encode([text]).ids.tolist() == library.encode_ordinary(text)


def test_long_texts_and_pieces(codec, library):
    texts = ["x" * (3 * BLOCK + 1), " " * 5000 + "a", "ab'll " * 4000, "é" * BLOCK]
    tokens = codec.encode(texts)
    assert tokens.ids.tolist() == [i for t in texts for i in library.encode_ordinary(t)]


def test_column_with_odd_rows(spark, codec, library):
    rows = [(1, "It's\n\n fine", "clash"), (2, None, None), (3, "", None), (1, "It's\n\n fine", "clash")]
    found = encode_bytes(spark.createDataFrame(rows, "doc_id int, text string, IDS string"), codec).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3]
    for row in found:
        text = dict((r[0], r[1]) for r in rows)[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        starts = [*row.offsets, len(text.encode())]
        assert [text.encode()[a:b] for a, b in zip(starts, starts[1:], strict=False)] == [library.decode_single_token_bytes(i) for i in row.ids]
    assert encode_bytes(spark.createDataFrame([], "text string"), codec).count() == 0
