"""Text statistics against a plain count, outliers on made-up groups, and tool calls with known answers."""

from __future__ import annotations

import random

from orderdeck.llm.outliers import judge_statistics, statistics
from orderdeck.llm.tool_calls import link_tool_calls


def plain(text):
    words = (text or "").encode().split()
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_statistics_match_a_plain_count():
    rng = random.Random(4)
    for n in (0, 3, 5, 6, 40, 200):
        text = "".join(rng.choice(["a", "éa", "b#", "|", " x"]) + rng.choice([" ", "\n", "\t ", "\n\n"]) for _ in range(n))
        assert statistics(text)[:5] == plain(text)
    assert statistics(None) == (0, 0, 0, 0, 0, 0)


def test_junk_is_rejected_and_plain_text_stays(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 9)))
    rows = []
    for k in range(900):
        words = [word() for _ in range(rng.randrange(15, 400))]
        if k % 10 == 0:  # made-up junk: symbols on every word
            words = [w + "***" for w in words]
        rows.append((k, " ".join(words), "xy"[k % 2], None if k % 3 else "s", 1))
    rows += [(-1, None, None, None, 1), (-2, "", "x", "s", 1), (None, "one two", "x", None, 1), (-3, "say it again now please " * 4, "x", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind int")
    got = judge_statistics(docs).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert not any(k % 10 == 0 for k in kept if k >= 0) and not {-1, -2, -3, None} & kept
    assert len(kept) >= 800
    assert judge_statistics(docs.limit(0)).count() == 0


def test_small_source_of_junk_beside_large_clean_ones(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 9)))
    text = lambda end: " ".join(word() + end for _ in range(rng.randrange(60, 200)))
    # made-up junk: symbols on every word
    rows = [(k, text(""), "x", "ab"[k % 2]) for k in range(600)] + [(1000 + k, text("***"), "x", "junk") for k in range(12)]
    rows += [(2000 + k, text(""), "x", "small") for k in range(5)]
    got = {r.doc_id: r.kept for r in judge_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(got[1000 + k] for k in range(12)) and all(got[2000 + k] for k in range(5))
    assert sum(got[k] for k in range(600)) > 590


def test_tool_calls(spark):
    # made-up chat turns for this test
    calls = spark.createDataFrame(
        [
            (1, 1, "a", "find", '{"q": "tea", "n": 3}'),
            (1, 1, "a", "find", '{"q": "tea", "n": 3}'),
            (1, 3, "b", "send", '{ "to": {"z": 1, "b": [1, 2.50]}, "body": "@a" }'),
            (1, 0, "c", "send", '{"body": "@b", "x": true}'),
            (2, 1, "a", "find", '{"q": "@b"}'),
            (2, 2, "b", "find", '{"q": "@a"}'),
            (2, 3, "d", "find", '{"n": "@nope", "q": 5}'),
            (2, 4, "e", "gone", "[1]"),
            (None, 4, "f", "find", None),
            (3, 1, "g", "find", None),
        ],
        "conv_id long, turn long, call_id string, name string, arguments string",
    )
    results = spark.createDataFrame([(1, 2, "a", "green"), (1, 9, "a", "late"), (2, 9, "zz", "lost"), (None, 1, None, None)], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", False), ("send", "to", "object", True), ("send", "body", "string", True)], "name string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): (r.step, r.answered, r.errors, r.message) for r in link_tool_calls(calls, results, parameters).collect()}
    assert got == {
        (1, "a"): (0, True, [], '{"arguments":{"n":3,"q":"tea"},"id":"a","name":"find","result":"green"}'),
        (1, "b"): (1, False, [], '{"arguments":{"body":"@a","to":{"b":[1,2.5],"z":1}},"id":"b","name":"send"}'),
        (1, "c"): (2, False, ["missing to", "unknown x"], '{"arguments":{"body":"@b","x":true},"id":"c","name":"send"}'),
        (2, "a"): (None, False, [], '{"arguments":{"q":"@b"},"id":"a","name":"find"}'),
        (2, "b"): (None, False, [], '{"arguments":{"q":"@a"},"id":"b","name":"find"}'),
        (2, "d"): (0, False, ["unknown call in n", "wrong type of q"], '{"arguments":{"n":"@nope","q":5},"id":"d","name":"find"}'),
        (2, "e"): (0, False, ["bad arguments", "unknown tool"], '{"id":"e","name":"gone"}'),
        (None, "f"): (None, False, ["no id"], None),
        (3, "g"): (0, False, ["bad arguments"], '{"id":"g","name":"find"}'),
    }
    assert link_tool_calls(calls.limit(0), results.limit(0), parameters.limit(0)).count() == 0
