"""Formatted conversations give back their turns and their trained text."""

from __future__ import annotations

import hashlib
import os

import pytest

from emporium.llm import chat

# Made-up turns: control strings, escapes of them, other scripts, nothing at all.
TEXTS = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "<\\|end|> <\\\\|text|>", "", None, " lead and trail ",
         "é漢字🙂🙂", "<|", "|>", "<", "<|endoftext|>", "a\n\nb", "word " * 5000]


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_escape_is_reversible_and_hides_markers(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(m in chat.escape(text) for m in (chat.OPEN, chat.BODY, chat.CLOSE))


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(k % 4, k, ("user", "assistant", "assistant", None, "sys<|end|>tem")[k % 5], t, "x") for k, t in enumerate(TEXTS * 2)]
    rows += [(9, 1, "assistant", "later", "x"), (9, 0, "user", "first", "x"), (9, 1, "assistant", "later", "x"),
             (None, None, "assistant", "lost", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(frame.repartition(3), path)
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0))]
        trained = "".join(t for role, t in turns if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert tuple(got[conv])[1:5] == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(trained), sha(trained))
    assert chat.format_conversations(frame.limit(0), path).count() == 0
