"""Quality of a text, by supervised subword embeddings.

Words, pairs of words and the character n-grams of each word are hashed to
rows of a table of learned vectors.  The average of a document's vectors goes
through a softmax layer; both are trained by stochastic gradient descent on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import split_by
from orderdeck.llm.labelled import held_out, training_rows
from orderdeck.llm.words import WHITE, byte_table, slices, split_words, text_buffer

BUCKETS, SIZE = 1 << 17, 8
#: Bucket of a word that follows itself, whatever the word.
AGAIN = 0
#: A checksum of three bytes is the XOR of a part for each: by place, the part of every byte value.  The first also holds what all share.
PLACES = np.array([[crc32(bytes(k) + bytes([b]) + bytes(2 - k), 3) for b in range(256)] for k in range(3)], np.uint32)
PLACES[1:] ^= PLACES[0, 0]


def subwords(words: list[bytes]) -> np.ndarray:
    """Buckets of words of one length, a row for each: the word itself, then its n-grams of three bytes with its ends marked.

    Text without spaces is one word, so all of it counts.
    """
    marked = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).reshape(len(words), -1)
    grams = PLACES[0][marked[:, :-2]] ^ PLACES[1][marked[:, 1:-1]] ^ PLACES[2][marked[:, 2:]]
    whole = np.fromiter(map(crc32, words), np.uint32, len(words))
    return np.column_stack([whole, grams]) % (BUCKETS - 1) + 1


@dataclass
class Vocabulary:
    """The distinct words of several texts, and which of them each text holds in turn."""

    words: np.ndarray
    #: Number in ``words`` of every word of the texts.
    codes: np.ndarray
    #: Where each text begins in ``codes``, with the end of the last.
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Vocabulary:
        data, ends = text_buffer(texts)
        cut = split_words(data, ends, byte_table(WHITE))
        coded = cut.words.dictionary_encode()
        return cls(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), coded.indices.to_numpy(), cut.first)

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the words of each length, with their :func:`subwords`."""
        for _, at in split_by(np.fromiter(map(len, self.words), np.int64, len(self.words))):
            yield at, subwords(self.words[at].tolist())


def pairs(heads: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words."""
    mixed = (heads[:-1] * 0x5BD1E995 + heads[1:]) * 0x2545F491 >> 7
    return np.where(heads[:-1] == heads[1:], AGAIN, mixed % (BUCKETS - 1) + 1)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 4.0) -> tuple[np.ndarray, float]:
    """Each bucket's part in the log-odds of label 1, and their constant.

    A row holds the distinct buckets of a document, their shares and its label.
    """
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    out, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(rows)
    for epoch in range(epochs):
        for n, k in enumerate(rng.permutation(len(rows))):
            ids, share, label = rows[k]
            step = rate * (1 - (epoch * len(rows) + n) / steps)
            mean = share @ vectors[ids]
            odds = mean @ out + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[label] -= 1
            back = out @ error
            out -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.02 * error
            vectors[ids] -= step * np.outer(np.sqrt(share), back)
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000) -> tuple[np.ndarray, float]:
    """Train on at most ``most`` labelled documents that are not held out; whole texts."""

    def count(batches):
        for part in chain.from_iterable(map(slices, batches)):
            held = Vocabulary.of(part["text"])
            own = dict(chain.from_iterable(zip(at.tolist(), rows) for at, rows in held.buckets()))
            ids, shares = [], []
            for begin, end in pairwise(held.first):
                words = [own[k] for k in held.codes[begin:end].tolist()]
                all_ids = np.concatenate([*words, pairs(np.array([w[0] for w in words], np.int64))]) if words else np.array([AGAIN])
                kinds, times = np.unique(all_ids, return_counts=True)
                ids.append(kinds.astype(np.int32).tobytes())
                shares.append((times / len(all_ids)).astype(np.float32).tobytes())
            yield pa.record_batch({"ids": pa.array(ids, pa.binary()), "shares": pa.array(shares, pa.binary()), "label": part["label"]})

    sample = training_rows(docs, labels, "quality", most).mapInArrow(count, "ids binary, shares binary, label int")
    rows = [(np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.float32), r[2]) for r in sample.toLocalIterator()]
    return train(sorted(rows, key=lambda r: (r[2], len(r[0]), r[0].tobytes()))) if rows else (np.zeros(BUCKETS, np.float32), 0.0)


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, the chance of label 1) and ``predicted`` of every document.

    NULL and empty texts get the score of a document without any word.  A table
    without usable labels gives 0.5 throughout.  Repeated rows get equal scores.
    """
    parts, constant = fit(docs, labels, most)

    def score(batches):
        for part in chain.from_iterable(map(slices, batches)):
            held = Vocabulary.of(part["text"])
            sums, heads, sizes = np.zeros(len(held.words)), np.zeros(len(held.words), np.int64), np.zeros(len(held.words), np.int64)
            for at, rows in held.buckets():
                sums[at], heads[at], sizes[at] = parts[rows].sum(axis=1), rows[:, 0], rows.shape[1]
            own, sizes, linked = sums[held.codes], sizes[held.codes], parts[pairs(heads[held.codes])]
            scores = []
            for begin, end in pairwise(held.first.tolist()):
                if begin == end:
                    scores.append(float(parts[AGAIN]) + constant)
                    continue
                total = own[begin:end].sum() + linked[begin : end - 1].sum()
                scores.append(total / (sizes[begin:end].sum() + end - begin - 1) + constant)
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -60, 60)))
            yield pa.record_batch({"doc_id": part["doc_id"], "score": chance})

    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
