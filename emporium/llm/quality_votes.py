"""Quality classifier: similarity-weighted votes of the nearest labelled documents.

A document becomes a vector of two parts. Its wording is counted as hashed words and runs of four
characters; its form as character-shape pairs (which kind of character follows which) and words
that repeat the word before them. Over a bounded sample of labelled documents, each part is weighted
by rarity and reduced by a truncated singular value decomposition to a latent space. Sample and
spaces are small and broadcast; every document's cosine to every labelled vector is computed in
blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import use_small_batches

MAX_LABELLED = 4000   # labelled documents that the classifier is fitted on, at most
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512           # documents compared with all labelled vectors at once
WORDING = 0.5         # length of a vector's part for wording, against 1 for form
ACCEPT = 0.3          # score from which a document counts as good

# Kinds of bytes: lower case, upper case, digits, beyond ASCII, line break, other white space, and each
# ASCII mark for itself.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KINDS = 6 + len(_MARKS) + 1
_KIND = np.full(256, _KINDS - 1, np.int64)
for _chars, _kind in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (range(128, 256), 3),
                      ((10,), 4), ((9, 11, 12, 13, 32), 5)):
    _KIND[list(_chars)] = _kind
_KIND[[ord(c) for c in _MARKS]] = 6 + np.arange(len(_MARKS))
FORMS = _KINDS * _KINDS + 1
WORD_TERMS = 4096     # buckets of hashed words, and as many of hashed character runs
TERMS = FORMS + 2 * WORD_TERMS
_PLAIN = bytes(32 if chr(b) in _MARKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_REPEAT_WEIGHT = 4.0  # one term stands against all shape pairs


def term_vector(text: str | None) -> np.ndarray:
    """Square roots of the shares of each shape pair, of repeated words, of each bucket of words and of each
    bucket of character runs; zero for no words. Case of ASCII letters and marks around words don't count
    in the last two."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    out = np.zeros(TERMS, np.float32)
    if not words:
        return out
    kinds = _KIND[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=FORMS - 1)
    out[:FORMS - 1] = np.sqrt(pairs / max(1, len(raw) - 1))
    again = sum(map(bytes.__eq__, words, words[1:]))
    out[FORMS - 1] = _REPEAT_WEIGHT * np.sqrt(again / len(words))
    plain = raw.translate(_PLAIN).split()
    if plain:
        hashes = np.fromiter(map(crc32, plain), np.int64, len(plain))
        out[FORMS:FORMS + WORD_TERMS] = np.sqrt(np.bincount(hashes % WORD_TERMS, minlength=WORD_TERMS) / len(plain))
        c = np.frombuffer(b" " + b" ".join(plain) + b"   ", np.uint8).astype(np.uint32)
        runs = (c[:-3] | c[1:-2] << 8 | c[2:-1] << 16 | c[3:] << 24) * np.uint32(2654435761) >> np.uint32(20)
        out[FORMS + WORD_TERMS:] = np.sqrt(np.bincount(runs, minlength=WORD_TERMS) / len(runs))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, size, out=np.zeros_like(rows), where=size > 0)


class PackedTerms:
    """Term vectors of which only the numbers beside zero are held. A slice gives them in full."""

    def __init__(self, packed: list[bytes]):
        self.packed = packed

    @staticmethod
    def pack(vector: np.ndarray) -> bytes:
        held = np.flatnonzero(vector).astype(np.uint16)
        return held.tobytes() + vector[held].astype(np.float16).tobytes()

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, rows: slice) -> np.ndarray:
        packed = self.packed[rows]
        out = np.zeros((len(packed), TERMS), np.float32)
        for row, held in zip(out, packed):
            n = len(held) // 4
            row[np.frombuffer(held, np.uint16, n)] = np.frombuffer(held, np.float16, n, 2 * n)
        return out


def place(terms: np.ndarray, form: np.ndarray, wording: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in both spaces."""
    return _unit(np.hstack([_unit(terms[:, :FORMS] @ form), WORDING * _unit(terms[:, FORMS:] @ wording)]))


@dataclass(frozen=True)
class Neighbourhood:
    """The latent spaces of form and wording, and the labelled vectors in them."""
    form: np.ndarray     # terms x dimensions, rarity included
    wording: np.ndarray
    vectors: np.ndarray  # labelled documents x dimensions of both, of length 1
    labels: np.ndarray
    wordless: float = 0.0  # score of texts without a word

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 in the neighbours' votes."""
        out = np.zeros(len(texts))
        for k in range(0, len(texts), BLOCK):
            terms = np.stack([term_vector(t) for t in texts[k:k + BLOCK]])
            near = place(terms, self.form, self.wording) @ self.vectors.T
            n = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, n - 1, axis=1)[:, :n]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8
            total = weight.sum(axis=1)
            share = (weight * self.labels[best]).sum(axis=1) / np.where(total > 0, total, 1)
            out[k:k + BLOCK] = np.where(terms.any(axis=1), share, self.wordless)
        return np.clip(out, 0, 1)


def latent_space(terms: np.ndarray | PackedTerms, columns: slice) -> np.ndarray:
    """Terms x dimensions: rarity weights times the leading right singular vectors of some columns, found by
    subspace iteration over blocks of rows."""
    blocks = lambda: (terms[k:k + BLOCK][:, columns] for k in range(0, len(terms), BLOCK))
    held = sum((block > 0).sum(axis=0) for block in blocks())
    rarity = (np.log((1 + len(terms)) / (1 + held)) + 1).astype(np.float32)
    size = min(2 * DIMENSIONS, len(terms), len(rarity))
    axes = np.random.default_rng(7).standard_normal((len(rarity), size)).astype(np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(sum((block * rarity).T @ (block @ (rarity[:, None] * axes)) for block in blocks()))
    _, _, turn = np.linalg.svd(np.vstack([block @ (rarity[:, None] * axes) for block in blocks()]), full_matrices=False)
    return (rarity[:, None] * (axes @ turn[:DIMENSIONS].T)).astype(np.float32)


def fit_space(terms: np.ndarray | PackedTerms, labels: np.ndarray, wordless: float = 0.0) -> Neighbourhood:
    form, wording = latent_space(terms, slice(0, FORMS)), latent_space(terms, slice(FORMS, None))
    vectors = np.vstack([place(terms[k:k + BLOCK], form, wording) for k in range(0, len(terms), BLOCK)])
    return Neighbourhood(form, wording, vectors, labels.astype(np.float32), wordless)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", max_labelled: int = MAX_LABELLED) -> Neighbourhood:
    """Fit on the labelled documents, or on `max_labelled` of them picked by a hash of their id.

    Rows without an id or a label are left out; repeated ones count each. Texts without a word, null ones
    included, get the mean label of those among the picked documents, or of all of these if there are none.
    Only term counts of the picked documents reach the driver. Without any labelled document all texts get the score 1."""
    use_small_batches(docs.sparkSession)
    picked = (labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
                    .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
                    .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))

    @F.pandas_udf("binary")
    def terms_of(texts: pd.Series) -> pd.Series:
        return pd.Series([PackedTerms.pack(term_vector(t)) for t in texts])

    found = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
                 .select("id", "label", terms_of("text").alias("terms")))
    rows = sorted((r["id"], r["label"], bytes(r["terms"])) for r in found.toLocalIterator())
    worded = [r for r in rows if r[2]]
    share = lambda of: float(np.mean([r[1] for r in of])) if of else 1.0
    wordless = share([r for r in rows if not r[2]] or rows)
    if not worded:
        form, wording = np.ones((FORMS, 1), np.float32), np.ones((2 * WORD_TERMS, 1), np.float32)
        return Neighbourhood(form, wording, _unit(np.ones((1, 2), np.float32)), np.array([share(rows)]), wordless)
    return fit_space(PackedTerms([r[2] for r in worded]), np.array([r[1] for r in worded]), wordless)


def quality_score(model: Neighbourhood, text: Column, spark) -> Column:
    """The model's score of a text column, from 0 to 1 (label 1 likelier)."""
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, model: Neighbourhood, text: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The documents that score at least `accept`, with all their columns. Repeated rows stay or go together."""
    return docs.filter(quality_score(model, F.col(text), docs.sparkSession) >= accept)
