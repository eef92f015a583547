"""Repeated substrings, against a dictionary of every string's first document."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from orderdeck.llm.repeats import remove_repeats


def brute(rows, span):
    """First holder of every string, then one pass over each document."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - span + 1):
            s = data[p : p + span]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - span + 1):
            if first[data[p : p + span]] < i:
                gone[p : p + span] = [True] * span
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def sample(n=160, seed=1):
    rng = random.Random(seed)
    words = ["pan", "kettle", "über", "élan", "spoon", "a", "tea", "or", "fork", "日本"]
    say = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared = [say(12), say(30), say(9), "for " * 60]
    rows = []
    for i in range(n):
        parts = [say(rng.randrange(0, 40))]
        for _ in range(rng.randrange(0, 3)):
            parts += [rng.choice(shared), say(rng.randrange(0, 10))]
        rows.append((i * 7, " ".join(parts)))
    rows += [(9000 + k, rows[5][1]) for k in range(4)]
    rows += [(9100, None), (9101, ""), (9102, "x" * 49), (9103, "x" * 50), (9104, "x" * 3000), (9105, "x" * 51)]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    rows = sample()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()}
    assert got == brute(rows, 50)


def test_kept_text_holds_whole_characters_and_own_columns(spark):
    same = "é" * 40
    rows = [(1, "ab " + same, "x"), (2, "cd" + same + "!", None), (3, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    out = remove_repeats(docs, texts=True)
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} == {(1, "ab " + same, "x"), (2, "cd!", None), (3, None, "y")}


def test_odd_rows(spark):
    long = "the same words again and again in every row of this table"
    docs = spark.createDataFrame([(None, long), (None, long), (4, long), (4, long), (5, long)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, len(long)), (0, len(long)), (4, 0), (4, 0), (5, len(long))]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_and_without_any(spark):
    rng = random.Random(12)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, own = say(120), say(90)
    texts = [say(200) + shared + say(30), shared + say(250), say(380), own + say(40), say(10) + own, "short", None]
    rows = [(1, shared)] + [(i, t) for i in (5, None) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter(map(tuple, remove_repeats(docs, texts=True).collect()))
    # under 5 only the passage of document 1 goes; rows without an id come last and lose all that 5 holds
    cut = lambda t: t and t.replace(shared, "")
    assert got == Counter([(1, shared)] + [(5, cut(t)) for t in texts] + [(None, "" if t and len(t) >= 50 else t) for t in texts])
    alone = spark.createDataFrame([(1, shared)] + [(None, t) for t in texts], "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, remove_repeats(alone, texts=True).collect())) == Counter([(1, shared)] + [(None, cut(t)) for t in texts])
