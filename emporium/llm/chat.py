"""Chat formatting with a loss mask aligned by offsets.

A conversation is rendered whole and encoded once, with the offsets of its tokens. The turns'
spans are sorted, so the tokens inside each assistant text are found by binary search. Turn
markers are control tokens of their own; strings in the texts that look like one are escaped, and
both the turns and the trained text can be read back from the output alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import use_small_batches

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, " \
            "token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """One more backslash in every `<|`, `<\\|`, `<\\\\|` and so on, so that no marker can stand in a text."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{BODY}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, unescaped."""
    turns = [t.split(BODY) for t in formatted.split(CLOSE)[:-1]]
    return [(unescape(role.removeprefix(OPEN)), unescape(text)) for role, text in turns]


def mask(spans: list[tuple[int, int]], starts: list[int], ends: list[int]) -> list[bool]:
    """Whether each token lies in one of the sorted spans."""
    out = [False] * len(starts)
    for first, last in spans:
        k = bisect_left(ends, first + 1)
        while k < len(starts) and starts[k] < last:
            out[k] = True
            k += 1
    return out


def masked_text(formatted: str, starts: list[int], ends: list[int], loss: list[bool]) -> str:
    """All text under the loss mask, unescaped. Tokens may share a character whose bytes they split."""
    out, at = [], 0
    for inside, run in groupby(range(len(loss)), key=lambda k: bool(loss[k])):
        run = list(run)
        if inside:
            out.append(unescape(formatted[max(at, starts[run[0]]):ends[run[-1]]]))
        at = ends[run[-1]]
    return "".join(out)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer

    t = Tokenizer.from_str(definition)
    t.add_special_tokens([AddedToken(m, normalized=False) for m in (OPEN, BODY, CLOSE)])
    return t


def format_conversations(conversations: DataFrame, tokenizer_file: str, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its formatted text, its token ids with their character offsets, and the
    loss mask, which is true for the tokens of assistant texts.

    `tokenizer_file` is a byte-level tokenizer definition that the session can read locally; it travels
    to the executors with the task. Turns are ordered by `turn`, then role and text where turns are
    equal or null; repeated rows are turns of their own. A null role or text is empty. Rows with a null
    `conv_id` form one conversation. Other columns are ignored."""
    use_small_batches(conversations.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = conversations.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows = []
            for key, turns in zip(batch["conv_id"], batch["turns"]):
                formatted, spans = render([(t["role"], t["text"]) for t in turns])
                found = tokenizer.encode(formatted, add_special_tokens=False)
                starts, ends = [a for a, _ in found.offsets], [b for _, b in found.offsets]
                rows.append((None if pd.isna(key) else int(key), formatted, found.ids, starts, ends,
                             mask(spans, starts, ends)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "token_ids", "token_starts",
                                              "token_ends", "loss_mask"]).astype({"conv_id": "Int64"})

    turns = F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))))
    return (conversations.groupBy(F.col(conv_id).cast("long").alias("conv_id")).agg(turns.alias("turns"))
                         .mapInPandas(encode, FORMATTED))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text, recovered from formatted conversations alone."""
    import hashlib

    digest = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.pandas_udf(digest)
    def read(texts: pd.Series, starts: pd.Series, ends: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b, m in zip(texts, starts, ends, loss):
            turns = read_turns(t)
            trained = masked_text(t, list(a), list(b), list(m))
            sha = [hashlib.sha256(x.encode()).hexdigest()
                   for x in ("".join(f"{role}\n{text}\n" for role, text in turns), trained)]
            rows.append((len(turns), sha[0], len(trained), sha[1], len(t)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in digest.split(", ")])

    return formatted.select("conv_id", read("formatted", "token_starts", "token_ends", "loss_mask")
                            .alias("read")).select("conv_id", "read.*")
