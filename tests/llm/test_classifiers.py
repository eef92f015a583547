"""Quality and toxicity scores: held-out accuracy on made-up texts, odd rows, and the grammar's outputs."""

from __future__ import annotations

import random
from math import exp
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from orderdeck.llm.quality import AGAIN, BUCKETS, Vocabulary, fit, pairs, score_quality
from orderdeck.llm.toxicity import Grammar, MACHINE, OUTPUTS, score_toxicity, without_toxic


def sample(spark):
    # made-up texts: every third one is junk, every fourth one insults with an invented word
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 8)))
    docs, labels = [], []
    for k in range(600):
        words = [word() for _ in range(rng.randrange(20, 80))]
        if k % 4 == 0:
            words[5:5] = ["you", "grobnik"]
        docs.append((k, " ".join(w + "$$" if k % 3 == 0 else w for w in words), 0.5))
        labels.append((k, int(k % 3 != 0), int(k % 4 == 0)))
    docs += [(None, None, 1.0), (9000, "", 1.0), (9001, None, 1.0), (1, docs[1][1], 1.0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame([*labels, (None, 1, 1), (9000, None, None)], "doc_id long, quality int, toxic int")


def test_held_out_rows_are_told_apart(spark):
    docs, labels = sample(spark)
    for score, label in ((score_quality, "quality"), (score_toxicity, "toxic")):
        rows = score(docs, labels)
        assert rows.columns == ["doc_id", "held_out", "score", "predicted"]
        assert rows.count() == docs.count() and rows.filter("score is null or score < 0 or score > 1").count() == 0
        held = rows.filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert len(held) > 100 and sum(p == y for p, y in held) / len(held) > 0.97
        assert score(docs, labels.limit(0)).count() == docs.count()
        assert score(docs.limit(0), labels).count() == 0
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert {None, 9000, 9001, 1} <= kept and len(kept & set(range(0, 600, 4))) < 5


def test_machine_marks_denied_reported_and_aimed_insults():
    def said(*symbols):
        state = 0
        for s in symbols:
            state, out = MACHINE[state, s]
        return out

    assert said("word", "insult") == "insult"
    assert said("target", "word", "insult") == "aimed insult"
    assert said("target", "not", "word", "insult") == "denied insult"
    assert said("not", "word", "word", "word", "insult") == "insult"
    assert said("said", "word", "target", "insult") == "reported insult"


def test_text_without_spaces_is_read_to_its_end(spark):
    # made-up texts of one long word each, which differ only after the first 90 bytes
    rng = random.Random(9)
    say = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    texts = [say("天地人山水", 30) + say("茶米花" if k % 2 else "石火土", 60) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, quality int")
    held = score_quality(docs, labels).filter("held_out").collect()
    assert len(held) > 80 and sum(r.predicted == r.doc_id % 2 for r in held) / len(held) > 0.95


def buckets_of(word):
    """The word's checksum and those of its n-grams, one by one."""
    marked = b"<" + word + b">"
    return [x % (BUCKETS - 1) + 1 for x in (crc32(word), *(crc32(marked[k : k + 3], 3) for k in range(len(word))))]


def test_each_distinct_word_is_taken_apart_once():
    held = Vocabulary.of(pa.array(["to be or not to be", None, "", " \n", "é 天地人 to", "be"]))
    assert held.words.tolist() == [w.encode() for w in "to be or not é 天地人".split()]
    assert held.codes.tolist() == [0, 1, 2, 3, 0, 1, 4, 5, 0, 1] and held.first.tolist() == [0, 6, 6, 6, 6, 9, 10]
    taken = [(k, row.tolist()) for at, rows in held.buckets() for k, row in zip(at, rows, strict=True)]
    assert sorted(taken) == [(k, buckets_of(w)) for k, w in enumerate(held.words)]


def test_quality_is_the_mean_over_words_their_ngrams_and_pairs(spark):
    docs, labels = sample(spark)
    # made-up odd texts: none, blank, repeated words and rows, other white space, one long word
    odd = [(1, None), (1, ""), (2, " \t\n"), (None, "a"), (3, "a a a b"), (3, "a a a b"), (4, " é\u00a0ü\x0b天地人 <> "), (5, "x" * 3000)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    parts, constant = fit(docs, labels)
    rows = docs.collect()
    scored = score_quality(docs, labels).collect()
    assert [r.doc_id for r in scored] == [r.doc_id for r in rows]
    for row, found in zip(rows, scored, strict=True):
        words = [buckets_of(w) for w in (row.text or "").encode().split()]
        held = [b for w in words for b in w] + pairs(np.array([w[0] for w in words], np.int64)).tolist() or [AGAIN]
        assert found.score == pytest.approx(1 / (1 + exp(-parts[held].mean(dtype=float) - constant)), abs=1e-6)


def test_threats_count_wherever_their_target_stands(spark):
    # made-up threats and harmless sentences
    kinds = list(OUTPUTS)
    found = lambda text: {k for k, n in zip(kinds, Grammar({}).matches(text), strict=True) if n}
    assert found("I will kill you") == found("Ich werde dich töten") == found("je vais te tuer") == {"vowed threat"}
    assert found("you they should kill") == found("this heat can kill you") == found("I think they kill weeds") == {"aimed threat"}
    vows = ["I'm going to shoot you", "I am killing you tonight", "we will find you and kill you", "Ich erwürge dich", "je veux vous étrangler", "te voy a matar", "voy a matarte"]
    assert [t for t in vows if "vowed threat" not in found(t)] == []
    harmless = ["I think the frost will kill them", "We worry that smoking may kill you", "I asked the doctor whether it would kill him", "I hope you kill it", "Ich glaube, der Frost wird dich töten", "je crois que le gel va te tuer", "creo yo que el frío te va a matar"]
    assert [t for t in harmless if "vowed threat" in found(t)] == []
    assert found("I will shoot you a message") == set()
    assert found("kill the lights") == {"threat"}
    assert found("I won't kill you") == found("he said I will kill you") == set()
    docs, labels = sample(spark)
    new = [(9100, "I will kill you"), (9101, "I will call you"), (9102, "this heat can kill you"), (9103, "I'm going to shoot you"), (9104, "I think the frost will kill them")]
    new = spark.createDataFrame([(*r, 1.0) for r in new], docs.schema)
    scores = {r.doc_id: r.score for r in score_toxicity(new, labels, docs).collect()}
    assert scores[9101] < scores[9102] == scores[9104] < 0.7 < scores[9100] == scores[9103]
    assert {r.doc_id for r in without_toxic(new, labels, docs).collect()} == {9101, 9102, 9104}
    shared = spark.createDataFrame([(i, t, 1.0) for i in (7, None) for t in ("I will kill you", "I will call you")], docs.schema)
    assert sorted((r.doc_id or 0, r.text) for r in without_toxic(shared, labels, docs).collect()) == [(0, "I will call you"), (7, "I will call you")]


def test_stem_that_insults_only_beside_others():
    # made-up words: one of the stem is harmless, also when repeated, and two are not
    grammar = Grammar({"grubb*+": 1.0})
    assert not grammar.matches("a grubby path, a grubby field. Grubby!").any()
    assert grammar.matches("a grubby path and a grubbling.").any()
    assert not grammar.matches("").any()


def test_only_words_that_begin_like_an_insult_or_threat_are_taken_apart():
    # made-up insults, one shorter than a stem, also behind signs and among clauses that hold none
    grammar = Grammar({"grobnik": 2.0, "snurf*": 1.0, "zib": 1.0})
    kinds = list(OUTPUTS)
    found = lambda text: {k: round(float(np.expm1(n)), 6) for k, n in zip(kinds, grammar.matches(text), strict=True) if n}
    assert found("a long walk through quiet fields. nothing else happened there") == {} and "fields." not in grammar.seen
    assert found("quiet fields. You GROBNIK! more fields") == {"aimed insult": 2.0}
    assert found("«grobnik» _snurfing_ 'zib' zibs") == {"insult": 4.0}
    assert found("quiet.grobnik") == {} and found("quiet.grobnik zib") == {"insult": 3.0}
    assert found("  \n ") == found("") == found("... -- _") == {}
    assert "quiet" not in grammar.seen and "fields" not in grammar.seen
