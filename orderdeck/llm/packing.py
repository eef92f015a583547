"""Packing documents into training sequences, neighbours in meaning first.

Each document becomes a vector of hashed byte grams, projected to three
dimensions.  A Hilbert curve through that cube turns the position into one
key.  The curve is cut into ranges of equal text bytes, however the long
documents lie on it, and each range is sorted and filled into sequences, so a
sequence holds similar documents.
"""

from __future__ import annotations

import os
import re
import zlib
from math import erf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.common import id_column, keep, restore_id

DIMENSIONS, BITS, BUCKETS, GRAM = 3, 10, 1024, 5
PROJECTION = np.random.default_rng(7).choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
NORMAL = np.array([(1 + erf(x / 2**0.5)) / 2 for x in np.linspace(-4, 4, 8001)])
PARTITION_BYTES = 64 << 20
#: Stretches of the curve whose bytes are summed up; one that fills several ranges is shared out among them.
CELLS = 1 << 16
#: Places of a leading order that are packed together.
STRETCH = 512
CACHE = 400_000
#: Words that every step of the tokenizer treats alike: Latin-1 letters, then full stops and commas.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)")
#: A byte-level vocabulary writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: b for b in PRINTABLE} | {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def coordinates(data: bytes) -> np.ndarray:
    """Position of a text in the unit cube: its hashed byte grams under a fixed random projection."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < GRAM:
        codes = np.pad(codes, (0, GRAM - len(codes)))
    grams = codes[: len(codes) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams *= np.uint32(0x01000193)
        grams ^= codes[k : len(codes) - GRAM + 1 + k]
    vector = np.sqrt(np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=BUCKETS))
    spread = vector @ PROJECTION / np.linalg.norm(vector)
    return NORMAL[np.clip((spread + 4) * 1000, 0, 8000).astype(int)]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates with ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo rotations and reflections from the largest cube down
        below = (1 << level) - 1
        for i in range(n):
            on = (x[i] >> level & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(on, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip = np.where(x[n - 1] >> level & 1, flip ^ ((1 << level) - 1), flip)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


class WordTokenizer:
    """Token ids of whole texts, as bytes, with the words seen before kept in memory.

    The vocabulary's tokenizer splits at white space first, so ids of a text
    are those of its words in a row.  Words end at ASCII white space here; the
    tokenizer itself sees to any other.  The memory is emptied when it is full.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def part(self, word: str) -> bytes:
        if word not in self.parts:
            signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            self.parts[word] = np.array([t.id for t in self.model.tokenize(signs)], "<u4").tobytes()
        return self.parts[word]

    def word(self, word: str) -> bytes:
        if m := PLAIN.fullmatch(word):
            return self.part(m[1].lower()) + (self.part(m[2]) if m[2] else b"")
        return np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        words = text.encode().split()
        known = self.words
        if len(known) > CACHE:
            known.clear()
            self.parts.clear()
        for w in set(words).difference(known):
            known[w] = self.word(w.decode())
        return b"".join(map(known.__getitem__, words))


def equal_ranges(placed: DataFrame, least: int, size: int = PARTITION_BYTES) -> DataFrame:
    """Rows in partitions of about equal ``bytes``, in the order of ``part`` and ``key``.

    There are at least ``least`` partitions, and more where they would hold over
    ``size`` bytes.  Documents that share a stretch of the curve, such as many
    copies of one text, may fill several partitions.
    """
    low, high, total = placed.agg(F.min("part"), F.max("part"), F.sum("bytes")).first()
    low, high, total = low or 0, high or 0, total or 1
    count = max(least, total // size)
    along = (F.coalesce("part", F.lit(low)) - low + F.col("key") / (1 << DIMENSIONS * BITS)) / (high - low + 1)
    rows = placed.withColumn("cell", F.least(F.floor(along * CELLS), F.lit(CELLS - 1)).cast("int"))
    cells = rows.groupBy("cell").agg(F.sum("bytes").alias("held"))
    # at most CELLS rows, at any size of the input
    cells = F.broadcast(cells.withColumn("upto", F.sum("held").over(Window.orderBy("cell"))))
    within = F.pmod(F.xxhash64("id", "row"), F.lit(1 << 20)) / (1 << 20)
    place = F.floor((F.col("upto") - F.col("held") * (1 - within)) * count / total)
    return rows.join(cells, "cell").repartitionById(count, F.least(place, F.lit(count - 1)).cast("int"))


def pack(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 2, leading: str | None = None, stretch: int = STRETCH) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the path of a word-based ``tokenizers`` file; each
    document is followed by ``end_id``.  Returns a row for each piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence.  What is left at the end
    of a partition goes to sequences whose lengths are powers of two, so no
    sequence needs padding.

    ``leading`` names a column of whole numbers, such as the slots of a mix.  Its
    order then holds from stretch to stretch of so many numbers, and similar
    documents are put together within each: sequences read by ``sequence_id``
    keep the mix.

    A NULL or empty text is just the end id.  Rows without an id or with a
    repeated one are packed like any other.
    """

    def place(batches):
        for batch in batches:
            points = np.array([coordinates((t or "").encode()) for t in batch["text"].to_pylist()]).reshape(-1, DIMENSIONS)
            key = hilbert_key(np.minimum(points * (1 << BITS), (1 << BITS) - 1).astype(np.int64))
            yield pa.record_batch({"id": batch["id"], "part": batch["part"], "key": pa.array(key), "text": batch["text"]})

    def fill(batches):
        tokens = WordTokenizer(tokenizer)
        sequence, used = TaskContext.get().partitionId() << 36, 0
        tail: list[tuple] = []
        for batch in batches:
            done = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = tokens(text or "") + end_id.to_bytes(4, "little")
                start, total = 0, len(ids) // 4
                while start < total:
                    size = min(total - start, length - used)
                    tail.append((i, start, ids[4 * start : 4 * (start + size)], total, used))
                    start, used = start + size, used + size
                    if used == length:
                        done += [(d, s, len(x) // 4, zlib.crc32(x), n, sequence, o) for d, s, x, n, o in tail]
                        tail, used, sequence = [], 0, sequence + 1
            yield rows(done)
        done, taken = [], 0
        while used:
            room = 1 << used.bit_length() - 1
            used -= room
            offset = 0
            while offset < room:
                i, start, ids, total, _ = tail[0]
                now = ids[: 4 * (room - offset)]
                done.append((i, start, len(now) // 4, zlib.crc32(now), total, sequence, offset))
                offset += len(now) // 4
                tail[0] = (i, start + len(now) // 4, ids[len(now) :], total, 0)
                if not tail[0][2]:
                    tail.pop(0)
            sequence += 1
        yield rows(done)

    def rows(done):
        names = ("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*done, strict=True) if done else [()] * 7)], names)

    part = F.floor(F.col(leading) / stretch).cast("long") if leading else F.lit(0).cast("long")
    placed = docs.select(id_column().alias("id"), part.alias("part"), F.col("text").cast("string").alias("text")).mapInArrow(place, "id long, part long, key long, text string")
    placed = placed.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).withColumn("row", F.monotonically_increasing_id())
    placed = keep(placed, "packing-placed")
    ranges = equal_ranges(placed, docs.sparkSession.sparkContext.defaultParallelism)
    along = ranges.sortWithinPartitions("part", "key", "id").select("id", "text")
    out = along.mapInArrow(fill, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return out.select(restore_id("id").alias("doc_id"), *out.columns[1:])
