import random

from tokenizers import Tokenizer

from meteostar.llm.bpe import cut, encode_texts
from meteostar.llm.lengths import length_histogram, token_count
from tests.llm.conftest import ODD_TEXTS

PARTS = ["a", "the", "ing", "'s", "'", "é", "日本", "!!", "12", "<|endoftext|>", "👍🏽", "\t", "　", "e", " ", "\n"]


def test_parts_join_to_the_encoding_of_the_whole(codec, tokenizer_file):
    library, rng = Tokenizer.from_file(str(tokenizer_file)), random.Random(3)
    for turn in range(600):
        pool = rng.sample(PARTS, rng.randint(1, 5)) if turn % 2 else PARTS
        text = "".join(rng.choices(pool, k=rng.randint(1, 400)))
        parts = cut(text, codec.special_tokens, rng.choice([3, 7, 20]))
        ids = codec.join_all([(on, codec.encode_piece(data) if piece else codec.encode(data.decode())) for piece, on, data in parts])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_and_odd_texts_match_the_library(spark, odd_documents, codec, tokenizer_file):
    library = Tokenizer.from_file(str(tokenizer_file))
    rows = encode_texts(odd_documents.withColumnRenamed("score", "text2"), codec, long=1000).collect()
    assert len(rows) == odd_documents.count()
    found = {row["doc_id"]: row for row in rows if row["doc_id"] not in (None, 3)}
    for i, text in enumerate(ODD_TEXTS):
        if i in found:
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert found[i]["ids"] == ids
            assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_histogram_answers_for_every_limit(spark, odd_documents, codec):
    lengths = [3, 3, 1, 2000, 1024, 0, 1023, 5000]
    counted = spark.createDataFrame([(n,) for n in lengths], "n_tokens long").groupBy("n_tokens").count()
    for row in length_histogram(counted).collect():
        limit = row["n_tokens"]
        assert row["documents"] == lengths.count(limit)
        assert row["documents_within"] == sum(n <= limit for n in lengths)
        assert row["tokens_within"] == sum(min(n, limit) for n in lengths)
        assert row["tokens_total"] == sum(lengths)
        assert row["share_within"] == row["documents_within"] / len(lengths)
    assert length_histogram(counted.limit(0)).collect() == []
    counts = [row[0] for row in odd_documents.select(token_count(odd_documents["text"], codec)).collect()]
    assert counts[:2] == [0, 0]
