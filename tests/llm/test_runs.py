"""Periodic runs, against a search at every place and period."""

from __future__ import annotations

import random
import re

import numpy as np

from orderdeck.llm.jobs import run_digests
from orderdeck.llm.runs import find_runs, periodic_runs


def brute(words):
    """Every longest stretch that keeps a period, if no smaller period keeps it too."""
    n, found = len(words), []
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            begin = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            length = i + p - begin
            x = words[begin : begin + length]
            if length >= max(24, 3 * p) and not any(x[q:] == x[:-q] for q in range(1, p)):
                found.append((begin, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(rng, size):
    words = []
    while len(words) < size:
        block = [rng.choice("abcdefghi"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 40))]
        words += (block * 6)[: rng.randrange(1, 6 * len(block) + 1)]
    return words


def test_matches_a_search_at_every_place(spark):
    rng = random.Random(4)
    texts = [rng.choice([" ", "\n", " \t "]).join(looped(rng, rng.choice([5, 60, 300]))) for _ in range(60)]
    texts += [None, "", " \n", "a", "été " * 23, "été " * 24, " 日本 語\v" * 12, "no break " * 24, texts[3], texts[3]]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts) and got[0].asDict().keys() == {"doc_id", "text", "runs", "collapsed"}
    for row in got:
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        runs = brute(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for begin, length, p in runs for i in range(begin + p, begin + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_a_very_long_loop():
    codes = np.append(np.tile([1, 2, 3], 40_000), 9)
    assert [x.tolist() for x in find_runs(codes, np.zeros(len(codes), int))] == [[0], [120_000], [3]]


def test_digests_name_the_run_with_most_repeats(spark):
    text = "x y z " * 10 + "stop " + "a b " * 20 + "end " + "c d " * 20
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 31, 40, 2, 20_000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
