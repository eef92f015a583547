"""Mixing against its deviation bound; packing against an exact round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderdeck.llm.jobs import SOURCE_WEIGHTS
from orderdeck.llm.mixing import in_mixed_order, mix, schedule, shares
from orderdeck.llm.packing import equal_ranges, hilbert_key, pack


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 0.5, "b": 0.3, None: 0.2}, {str(k): 1 + k % 7 for k in range(40)}, {"big": 1000, "x": 1, "y": 1}])
def test_no_source_strays_a_block_from_its_share(weights):
    slots = shares(weights, 512)
    assert sum(slots.values()) == 512
    seen = Counter()
    for source, j, slot in schedule(slots):
        assert seen[source] == j
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * n / 512) < 1 for s, n in slots.items())


@pytest.mark.parametrize("weights", [SOURCE_WEIGHTS | {f"src{k}": 0.035 for k in range(5, 20)}, {"a": 1 / 3, "b": 0.5}, {str(k): 1 for k in range(5000)}])
def test_given_weights_hold_over_many_cycles(weights):
    slots = shares(weights)
    cycle, total = sum(slots.values()), sum(weights.values())
    blocks = 100_000
    assert all(abs(n * blocks / cycle - w / total * blocks) < 1 for n, w in ((slots[s], w) for s, w in weights.items()))


def test_sequences_keep_the_mix(spark):
    # made-up texts: each source has words of its own, so similarity alone would keep the sources apart
    docs = spark.createDataFrame([(k, "abc"[k % 3], " ".join(["tea pot", "red car", "old sun"][k % 3] for _ in range(40))) for k in range(6000)], "doc_id long, source string, text string")
    mixed = mix(docs, {"a": 0.2, "b": 0.3, "c": 0.5}, block=4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(mixed, path, length=512, leading="slot", stretch=50).filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert len(pieces) == 6000
    for at in range(0, 3000, 600):
        part = Counter("abc"[r.doc_id % 3] for r in pieces[at : at + 600])
        assert all(abs(part[s] / 600 - w) < 0.05 for s, w in {"a": 0.2, "b": 0.3, "c": 0.5}.items())


def test_mix_keeps_all_rows_and_follows_weights(spark):
    rows = [(k, "abc"[min(k % 6, 2)], k) for k in range(6000)] + [(None, None, 1), (None, None, 1), (3, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long").repartition(7)
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    out = mix(docs, weights, block=4)
    assert out.columns == ["doc_id", "source", "block_no", "slot", "place"]
    got = out.orderBy("slot", "place").collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(r[:2] for r in rows)
    assert len({(r.slot, r.place) for r in got}) == len(rows)
    part = Counter(r.source for r in got[:2000])
    # the two rows without a source are used up at once, and the others go on in their proportions
    assert all(abs(part[s] / 2000 - w) < 0.02 for s, w in weights.items())
    ordered = in_mixed_order(docs, weights, block=4)
    assert ordered.columns == docs.columns and [r.doc_id for r in ordered.collect()] == [r.doc_id for r in got]
    assert mix(docs.limit(0)).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    key = hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_give_back_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rng = random.Random(5)
    words = ["Tea,", "don't", "naïve", "ΣΑΣ", "1234", "...", "ﬁn", "ét", "İx", "日本語", "a b", "stop.,.", "<|endoftext|>", "ß", "Pot"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 900, 9000]))) for _ in range(40)] + [None, "", "\n \t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096 and at & (at - 1) == 0
    assert pack(docs.limit(0), path).count() == 0
