import os
from pathlib import Path

import pytest

from meteostar.llm.bpe import Codec

#: Texts, made up for the tests, that operators must take without harm.
ODD_TEXTS = [None, "", " \t\n", "one", "É ß İ Ǆ", "a\x00b \x1c c", "word " * 3000, "x" * 5000, "日本語" * 50, "👍🏽 <|endoftext|>", "\n\n\n"]


@pytest.fixture
def odd_documents(spark):
    """Odd texts with null and repeated ids, and columns named like those that operators add."""
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, "one"), (3, "another text of the same id")]
    clashing = [(*row, 0.5, 1, 7, True, [1], "x") for row in rows]
    names = "doc_id long, text string, score double, label int, n int, kept boolean, ids array<int>, set_id string"
    return spark.createDataFrame(clashing, names)


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def codec(tokenizer_file):
    return Codec(tokenizer_file.read_text())
