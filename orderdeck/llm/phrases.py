"""Phrases whose words stand together far more often than chance would have it.

Phrases grow word by word from their first word, the most promising first.  A
phrase scores at most (words of the language) / (count of its first word), since
cutting it after that word leaves a rest at least as frequent as the phrase.  So
rare first words are grown first, and once enough phrases have been scored,
beginnings that cannot reach the lowest of them are never grown.

Each round reads the texts once.  It sends the tasks a bounded number of
beginnings to grow and of phrases to count, and sums what they find.  All other
state stays in distributed tables.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.common import keep
from orderdeck.llm.words import byte_table, slices, split_words, text_buffer

BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Each round grows first words up to so many times more frequent than the last one did.
STEP = 64

_COUNTS = "lang string, phrase string, n_words int, a long, left string, right string"


class Beginnings:
    """Phrases as paths of words, looked up for many places at once.

    ``rows`` holds (lang, phrase, whether to count every phrase that is one word
    longer).  The other phrases are counted themselves.
    """

    def __init__(self, rows: list[tuple[str, str, bool]]):
        words: dict[str, int] = {}
        self.roots: dict[str, int] = {}
        nodes: dict[tuple[int, int], int] = {}
        marks = []
        for lang, phrase, grows in rows:
            node = self.roots.setdefault(lang, -1 - len(self.roots))
            for word in phrase.split(" "):
                node = nodes.setdefault((node, words.setdefault(word, len(words))), len(nodes))
            marks.append((node, grows))
        self.words = pa.array(list(words), pa.string())
        self.grows, self.counts = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
        for node, grows in marks:
            (self.grows if grows else self.counts)[node] = True
        for (node, _), child in nodes.items():
            if node >= 0 and self.grows[node]:
                self.counts[child] = False  # counted with its beginning
        keys = np.array([self._key(np.int64(n), np.int64(w)) for n, w in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], np.array(list(nodes.values()), np.int64)[order]

    def _key(self, node, word):
        return (node + len(self.roots)) << 32 | word

    def step(self, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node one word further on, or -1."""
        key = self._key(node, word)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (word >= 0), self.children[at], -1)


class Pieces:
    """The lower-cased words of some texts, with the number of the piece that each stands in."""

    def __init__(self, part: pa.RecordBatch):
        data, ends = text_buffer(part["text"])
        data = LOWER[data]
        cut = split_words(data, ends, byte_table(BREAKS + BLANKS))
        words = cut.words.dictionary_encode()
        self.codes, self.dictionary = words.indices.to_numpy().astype(np.int64), words.dictionary
        langs = part["lang"].dictionary_encode()
        self.langs = langs.dictionary
        text = np.repeat(np.arange(part.num_rows), np.diff(cut.first))
        self.lang = langs.indices.to_numpy()[text].astype(np.int64)
        self.piece = np.searchsorted(np.flatnonzero(byte_table(BREAKS)[data]), cut.starts) + text
        self.n = len(text)

    def neighbour(self, at: np.ndarray, step: int) -> np.ndarray:
        """Word numbers beside places; -1 beyond the piece."""
        there = np.clip(at + step, 0, self.n - 1)
        return np.where((at + step == there) & (self.piece[there] == self.piece[at]), self.codes[there], -1)


def _word_counts(batches):
    """Occurrences of every word, and of all words together as the word NULL."""
    for batch in batches:
        for part in slices(batch):
            text = Pieces(part)
            if not text.n:
                continue
            size = len(text.dictionary)
            key, a = np.unique(text.lang * size + text.codes, return_counts=True)
            total = np.bincount(text.lang, minlength=len(text.langs))
            langs = pa.concat_arrays([text.langs.take(pa.array(key // size)), text.langs])
            words = pa.concat_arrays([text.dictionary.take(pa.array(key % size)), pa.nulls(len(total), pa.string())])
            yield pa.record_batch({"lang": langs, "phrase": words, "a": pa.array(np.concatenate([a, total]))})


def _grown(text: Pieces, known: Beginnings, longest: int):
    """Places of the phrases to count, by length, each with a number that tells its words."""
    vocabulary = pc.index_in(text.dictionary, known.words).fill_null(-1).to_numpy().astype(np.int64)
    roots = np.array([known.roots.get(x, 0) for x in text.langs.to_pylist()], np.int64)
    first = np.where(roots[:, None] < 0, known.step(roots[:, None], vocabulary[None, :]), -1)
    node = first[text.lang, text.codes]
    at = np.flatnonzero(node >= 0)
    node = node[at]
    size = len(text.dictionary)
    for length in range(2, longest + 1):
        after = text.neighbour(at, length - 1)
        at, node, after = at[after >= 0], node[after >= 0], after[after >= 0]
        child = known.step(node, vocabulary[after])
        wanted = known.grows[node] | (child >= 0) & known.counts[child]
        yield length, at[wanted], node[wanted] * size + after[wanted]
        at, node = at[child >= 0], child[child >= 0]


def _phrase_counts(text: Pieces, length: int, at: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """Occurrences of each phrase, with the word that stands left and right of all of them, if one does."""
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    one = at[begins]
    columns = {"lang": text.langs.take(pa.array(text.lang[one]))}
    columns["phrase"] = pc.binary_join_element_wise(*[text.dictionary.take(pa.array(text.codes[one + k])) for k in range(length)], " ")
    columns["n_words"] = pa.array(np.full(len(one), length, np.int32))
    columns["a"] = pa.array(np.diff(np.append(begins, len(at))))
    for name, step in (("left", -1), ("right", length)):
        beside = text.neighbour(at, step)
        same = np.minimum.reduceat(beside, begins)
        mixed = (same < 0) | (same != np.maximum.reduceat(beside, begins))
        columns[name] = pc.if_else(pa.array(mixed), "", text.dictionary.take(pa.array(np.maximum(same, 0))))
    return pa.record_batch(columns)


def _score(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every phrase of two words or more.

    Counts not known yet are taken for the least they can be, the phrase's own,
    so ``score`` is then an upper bound; ``missing`` lists those parts.
    """
    cuts = phrases.filter("n_words > 1").select("lang", "phrase", "n_words", "a", "whole", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    words = F.split("phrase", " ")
    cuts = cuts.withColumn("first", F.array_join(F.slice(words, 1, F.col("k")), " ")).withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("n_words")), " "))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"], "left").join(part("rest", "r"), ["lang", "rest"], "left").join(totals, "lang")
    big = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"cast(1000 * {big('a')} as decimal(20, 0)) * cast(n as decimal(18, 0)) div ({big('coalesce(l, a)')} * {big('coalesce(r, a)')})")
    missing = F.array_compact(F.array(F.when(F.col("l").isNull(), F.col("first")), F.when(F.col("r").isNull(), F.col("rest"))))
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    out = cuts.groupBy("lang", "phrase").agg(F.first("n_words").alias("n_words"), F.first("a").alias("a"), F.first("whole").alias("whole"), F.first("n").alias("n"), best, F.flatten(F.collect_list(missing)).alias("missing"))
    return out.select("lang", "phrase", "a", "n", "whole", "best.score", "best.l", "best.r", "missing")


def mine_phrases(docs: DataFrame, *, most: int = 2000, least: int = 100, longest: int = 5, batch: int = 400_000) -> DataFrame:
    """The ``most`` highest-scoring phrases of two to ``longest`` words in every language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends,
    and those into words at spaces and tabs.  A phrase needs ``least``
    occurrences within pieces.  Cut in two, it scores floor(1000 * a * n / (l * r)),
    from the counts of the phrase, all words, and both parts; its lowest-scoring
    cut counts.  A phrase that only ever occurs inside a longer one is left out.

    Returns lang, rank, phrase, a, l, r, n and score.  A NULL language is
    ``und``; NULL and empty texts have no words.  Every row counts, repeated or
    not; columns other than ``text`` and ``lang`` are not read.  Phrases with equal
    scores are ranked by count, then text.  ``batch`` bounds what a round sends to
    the tasks, not the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = texts.mapInArrow(_word_counts, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    counts = keep(counts.filter(F.col("phrase").isNull() | (F.col("a") >= least)), "phrases-words")
    totals = counts.filter("phrase is null").select("lang", F.col("a").alias("n"))
    words = counts.filter("phrase is not null").select("lang", "phrase", F.lit(1).alias("n_words"), "a", F.lit(False).alias("whole"))
    # the first word's count bounds the score of all that begins with it
    heads = words.select("lang", F.col("phrase").alias("head"), F.col("a").alias("head_a")).join(totals, "lang")

    found, done, scores, limit = [words], [], None, least
    most_frequent = heads.agg(F.max("head_a")).first()[0] or 0
    while True:
        limit = min(limit * STEP, most_frequent)
        phrases = reduce(DataFrame.unionByName, found).dropDuplicates(["lang", "phrase"])
        chosen = keep(_next_round(phrases, heads, scores, done, limit, most, longest, batch), "phrases-chosen")
        sent = [tuple(r) for r in chosen.select("lang", "phrase", "grows").collect()]
        if not sent and limit >= most_frequent:
            break
        if not sent:
            continue
        done.append(chosen.filter("grows").select("lang", "phrase"))
        known = spark.sparkContext.broadcast(Beginnings(sent))

        def grow(batches, known=known):
            for rows in batches:
                for part in slices(rows):
                    text = Pieces(part)
                    for length, at, key in _grown(text, known.value, longest) if text.n else ():
                        if len(at):
                            yield _phrase_counts(text, length, at, key)

        # numbers, unlike strings, are compared within a hash aggregation
        marks = [F.when(F.col(side) == "", 0).otherwise(F.xxhash64(side)).alias(side) for side in ("left", "right")]
        beside = lambda side: (F.min(side) == F.max(side)) & (F.min(side) != 0)
        grown = texts.mapInArrow(grow, _COUNTS).select("lang", "phrase", "n_words", "a", *marks).groupBy("lang", "phrase").agg(
            F.max("n_words").alias("n_words"), F.sum("a").alias("a"), (beside("left") | beside("right")).alias("inside"))
        grown = grown.filter(F.col("a") >= least).select("lang", "phrase", "n_words", "a", (~F.col("inside") | (F.col("n_words") == longest)).alias("whole"))
        found.append(keep(grown, "phrases-grown"))
        scores = keep(_score(reduce(DataFrame.unionByName, found).dropDuplicates(["lang", "phrase"]), totals), "phrases-scores")
    if scores is None:
        scores = _score(words, totals)
    return _top(scores, most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _top(scores: DataFrame, most: int) -> DataFrame:
    """The best phrases of each language whose scores are settled."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scores.filter(F.col("whole") & (F.size("missing") == 0)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _next_round(phrases: DataFrame, heads: DataFrame, scores: DataFrame | None, done: list[DataFrame], limit: int, most: int, longest: int, batch: int) -> DataFrame:
    """The beginnings to grow next and the parts still to be counted, the highest bounds first."""
    reach: Column = F.expr("1000 * cast(n as decimal(20, 0)) div head_a")
    open_ = phrases.filter(F.col("n_words") < longest).withColumn("head", F.substring_index("phrase", " ", 1))
    open_ = open_.join(heads, ["lang", "head"]).filter(F.col("head_a") <= limit).select("lang", "phrase", reach.alias("bound"), F.lit(True).alias("grows"))
    if done:
        open_ = open_.join(reduce(DataFrame.unionByName, done), ["lang", "phrase"], "left_anti")
    if scores is not None:
        parts = scores.filter(F.size("missing") > 0).select("lang", F.explode("missing").alias("phrase"), F.col("score").alias("bound"))
        parts = parts.groupBy("lang", "phrase").agg(F.max("bound").alias("bound")).withColumn("grows", F.lit(False))
        lowest = _top(scores, most).filter(F.col("rank") == most).select("lang", F.col("score").alias("lowest"))
        open_ = open_.unionByName(parts).join(lowest, "lang", "left").filter(F.col("bound") >= F.coalesce("lowest", F.lit(0))).drop("lowest")
    return open_.orderBy(F.desc("bound"), "lang", "phrase").limit(batch)
