"""SimHash groups, against all pairs compared one by one."""

from __future__ import annotations

import random

import xxhash

from orderdeck.llm.components import components
from orderdeck.llm.simhash import fingerprint, near_duplicates, one_of_each_group


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute(rows):
    bits = [plain_fingerprint(t) for _, t in rows]
    group = {i: {i} for i, _ in rows}
    for x in range(len(rows)):
        for y in range(x):
            if (bits[x] ^ bits[y]).bit_count() <= 4:
                a, b = group[rows[x][0]], group[rows[y][0]]
                if a is not b:
                    a |= b
                    for i in b:
                        group[i] = a
    return {i: (f"{b:016x}", min(group[i])) for (i, _), b in zip(rows, bits, strict=True)}


def sample():
    rng = random.Random(3)
    vocabulary = ["cup", "Lid", "ÄRGER", "menu", "plate", "salt", "oil", "rye", "fig", "jam"]
    rows = []
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 400))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            near = list(words)
            for _ in range(rng.randrange(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n ", "\t"]).join(near)))
    rows += [(900, None), (901, ""), (902, " "), (903, "One"), (904, "one"), (905, " \n")]
    rng.shuffle(rows)
    return rows


def test_groups_match_all_pairs(spark):
    rows = sample()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == brute(rows)
    kept = {r.doc_id for r in one_of_each_group(docs).collect()}
    assert kept == {root for _, root in brute(rows).values()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 7), (7, 7), (7, 7), (9, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint("a b") == plain_fingerprint("a b")


def test_rows_that_share_an_id_or_have_none_are_judged_apart(spark):
    rows = [(1, "a b"), (5, "a b"), (5, "cup of tea"), (None, "a b"), (None, "salt and oil"), (None, "rye")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in one_of_each_group(docs).collect()}
    assert got == {(1, "a b"), (5, "cup of tea"), (None, "salt and oil"), (None, "rye")}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 600).selectExpr("id + 1 as a", "id as b").unionByName(spark.createDataFrame([(1001, 1002), (1002, 1002)], "a long, b long"))
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {**{n: 1 for n in range(2, 601)}, 1002: 1001}
