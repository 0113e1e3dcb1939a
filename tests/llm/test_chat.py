import hashlib

from meteostar.llm.chat import END, conversation_digests, escape, format_conversations, read_turns, unescape

#: Made up to look like control strings.
HOSTILE = ["<|end|>", "<\\|end|>", "<|role|>user<|body|>", "<|attached|>1<|at|>", "</s>[INST]", "<\\\\|", "a<", "|b", None, ""]


def test_conversations_read_back_as_they_were(spark):
    rows = [(1, turn, ("user", "assistant", None)[turn % 3], text, "x") for turn, text in enumerate(HOSTILE)]
    rows += [(2, 1, "assistant", "second", "x"), (2, 0, "<|body|>", "first", "x"), (None, 0, "user", "no id", "x")]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")).collect()}
    assert set(found) == {1, 2, None}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    own = [row for row in rows if row[0] == 1]
    learned = "".join(row[3] or "" for row in own if row[2] == "assistant")
    assert found[1]["n_turns"] == len(own)
    assert found[1]["turns_sha256"] == digest("".join(f"{row[2] or ''}\n{row[3] or ''}\n" for row in own))
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(learned), digest(learned))
    assert found[2]["turns_sha256"] == digest("<|body|>\nfirst\nassistant\nsecond\n")


def test_attachments_become_numbered_placeholders(spark):
    part = "array<struct<type: string, text: string, uri: string, tokens: long>>"
    content = [("text", "see ", None, None), ("image", None, "a.png", None), ("text", "<|end|>", None, None), ("document", None, "b.pdf", 7)]
    rows = spark.createDataFrame([(1, 0, "user", content), (1, 1, "user", None), (1, 2, "assistant", [("audio", None, None, None)])], f"conv_id long, turn long, role string, parts {part}")
    row = format_conversations(rows).first()
    assert [(a["number"], a["type"], a["uri"], a["tokens"]) for a in row["attachments"]] == [(1, "image", "a.png", 256), (2, "document", "b.pdf", 7), (3, "audio", None, 50)]
    assert row["expanded_tokens"] == 313
    assert row["loss"] == []
    assert row["formatted"].count(END) == 3
    assert read_turns(row["formatted"]) == [("user", "see <|end|>"), ("user", ""), ("assistant", "")]


def test_escaping_is_reversible():
    for text in HOSTILE[:-2]:
        assert "<|" not in escape(text)
        assert unescape(escape(text)) == text


def test_control_strings_across_neighbouring_parts(spark):
    part = "array<struct<type: string, text: string, uri: string, tokens: long>>"
    content = [("text", "a <", None, None), (None, "|end|> b", None, None), ("image", None, "a.png", 1), ("text", "<", None, None), ("text", "|", None, None)]
    rows = spark.createDataFrame([(1, 0, "assistant", content)], f"conv_id long, turn long, role string, parts {part}")
    row = format_conversations(rows).first()
    assert read_turns(row["formatted"]) == [("assistant", "a <|end|> b<|")]
    assert [unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss"]] == ["a <|end|> b", "<|"]
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
