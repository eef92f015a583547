"""Phrase mining, against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from orderdeck.llm.phrases import mine_phrases


def brute(rows, most, least):
    """Count all phrases, then apply each rule in turn."""
    f = defaultdict(Counter)
    for lang, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        n = sum(a for p, a in count.items() if len(p) == 1)
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= candidates[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def sample(seed=3, n=300):
    rng = random.Random(seed)
    words = ["the", "of", "Tea", "pot", "kettle", "über", "日本", "a", "sea", "salt", "x-y", "'"]
    fixed = ["new york city hall", "the salt of the sea", "tea pot", "tea pot lid", "ab cd ef gh ij kl"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for p in parts)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows + [("en", None), ("fr", ""), ("fr", " ... "), ("de", "loop " * 3000)]


def test_matches_counts_of_all_phrases(spark):
    rows = sample()
    docs = spark.createDataFrame([(lang, text, "other") for lang, text in rows], "lang string, text string, phrase string")
    for most, least in ((2000, 5), (12, 5)):
        got = sorted(tuple(r) for r in mine_phrases(docs, most=most, least=least).collect())
        assert got == brute(rows, most, least)


def test_small_rounds_give_the_same_phrases(spark):
    rows = sample(seed=9, n=80)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in mine_phrases(docs, most=10, least=5, batch=40).collect())
    assert got == brute(rows, 10, 5)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
