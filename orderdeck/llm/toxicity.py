"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: an insult, a threat, someone addressed, a negation, a
verb of speech, or any other word.  Small transducers rewrite the symbols of a
clause in turn: one marks what is denied, one what is only reported, one what
is aimed at somebody.  They are composed into one machine, which reads each
clause once.  A threat may name its target after the verb, so clauses with a
threat are read backwards too, and then once more for a speaker who vows it.  A document is scored by the clauses that match, so a denied or
quoted insult counts for what the labels say it counts for.

Insults and the weights of the machine's outputs are learned from labels.  Some
words are harmless alone and an insult only beside others of their stem.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import id_column, text_key
from orderdeck.llm.labelled import held_out, training_rows

WORD, INSULT, THREAT, TARGET, OBJECT, SPEAKER, NOT, SAID, HELPER, AND, THING = "word", "insult", "threat", "target", "object", "speaker", "not", "said", "helper", "and", "a"
PLAIN_SYMBOLS = (WORD, TARGET, OBJECT, SPEAKER, NOT, SAID, HELPER, AND, THING)
#: Function words of the grammar in English, German, French and Spanish.
SYMBOLS = {
    TARGET: "you your he she they her du ihr tu tú usted ustedes",
    OBJECT: "him them dich dir euch toi te vous ti os",
    SPEAKER: "i i'll i'm i’ll i’m we we'll we're we’ll we’re ich wir je nous yo voy vamos",
    NOT: "not never no isn't aren't won't can't cannot don't doesn't didn't wouldn't couldn't nicht kein keine nie pas jamais nunca jamás",
    SAID: "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió",
    HELPER: "will shall am going gonna to want wanna must swear promise just really personally soon find hunt werde werden muss jetzt vais veux allons quiero",
    AND: "and und et y",
    THING: "a an ein eine einen une una",
    THREAT: "kill killing murder murdering strangle strangling stab stabbing shoot shooting töten töte umbringen erwürgen erwürge erstechen ersteche erschießen erschieße "
    "tuer étrangler étrangle poignarder poignarde égorger égorge matar mataré estrangular estrangularé apuñalar apuñalaré",
}
FUNCTION_WORDS = {w: s for s, words in SYMBOLS.items() for w in words.split()}
#: What can be said of a clause, with the weight that each match has before any label is seen.  A vowed threat decides alone.
OUTPUTS = {"insult": 2.0, "aimed insult": 3.0, "denied insult": 0.5, "reported insult": 0.5, "threat": 1.0, "aimed threat": 3.0, "vowed threat": 12.0}
CLAUSE = re.compile(r"[.!?;:\n]+")
#: Spanish writes a pronoun and the verb before it as one word.
JOINING = ("matar", "estrangular", "apuñalar")
JOINED = re.compile(rf"\b({'|'.join(JOINING)})(te|os)\b")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Lengths of the stems that insults are learned by; compounds and inflected words need long ones.
STEMS = (4, 5, 6, 7, 8)
#: Ends the name of a stem that counts only where a document holds two or more different words of it.
SEVERAL = "+"
CACHE = 400_000

Arcs = dict[tuple[int, str], tuple[int, str]]


def marker(triggers: set[str], mark: str, reach: int) -> Arcs:
    """A transducer that adds ``mark`` to insults and threats up to ``reach`` words after a trigger; 0: to the clause's end."""
    arcs: Arcs = {}
    top = max(1, reach)
    for state in range(top + 1):
        then = state if not reach else max(0, state - 1)
        for symbol in PLAIN_SYMBOLS:
            arcs[state, symbol] = (top if symbol in triggers else then, symbol)
        for symbol in (INSULT, THREAT):
            for said in (symbol, f"denied {symbol}", f"reported {symbol}"):
                arcs[state, said] = (then, f"{mark} {symbol}" if state and said == symbol else said)
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``first`` and then ``second`` would do."""
    width = 1 + max(s for s, _ in second)
    return {(a * width + b, symbol): (to * width + second[b, out][0], second[b, out][1]) for (a, symbol), (to, out) in first.items() for b in range(width) if (b, out) in second}


MACHINE = compose(compose(marker({NOT}, "denied", 3), marker({SAID}, "reported", 0)), marker({TARGET, OBJECT}, "aimed", 0))


def aim_threats(said: list[str]) -> list[str]:
    """What the machine said of a clause, with threats whose target follows aimed too, and those of a speaker vowed.

    Only helpers and objects may stand between a speaker and the verb: in "I
    think the frost will kill them" nobody vows anything.  After "and", the
    speaker goes on ("I will find you and kill you").  What somebody will shoot
    you "a" copy of is no threat at all.
    """
    out, aimed = [], False
    for k in range(len(said) - 1, -1, -1):
        x = said[k]
        aimed = aimed or x in (TARGET, OBJECT)
        if x.endswith(THREAT) and said[k + 1 : k + 2] in ([TARGET], [OBJECT]) and said[k + 2 : k + 3] == [THING]:
            x = WORD
        out.append("aimed threat" if aimed and x == THREAT else x)
    out.reverse()
    speaks = waits = False
    for k, x in enumerate(out):
        if speaks and x == "aimed threat":
            out[k] = "vowed threat"
        elif x == SPEAKER or waits and x == AND:
            speaks, waits = True, False
        elif x not in (HELPER, OBJECT, THING):  # "voy a matar"
            speaks, waits = False, speaks and x == TARGET
    return out


class Grammar:
    """Matches of the machine in a text, given the learned insults (words, stems that end in ``*`` or ``*+``)."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        #: How insults and threats begin; any other word is passed over without being taken apart.
        self.starts = {name[: STEMS[0]] for name in [*insults, *SYMBOLS[THREAT].split()]}
        self.seen: dict[str, tuple[str, float, str, list[str]]] = {}

    def symbol(self, raw: str) -> tuple[str, float, str, list[str]]:
        """Symbol and weight of a word, the bare word, and those of its stems that count beside others."""
        word = EDGES.sub("", raw)
        if word in FUNCTION_WORDS:
            return FUNCTION_WORDS[word], 1.0, word, []
        names = keys(word)
        weight = max(self.insults.get(k, 0.0) for k in names)
        return INSULT if weight else WORD, weight, word, [k for k in names if k + SEVERAL in self.insults]

    def suspects(self, words: list[str]) -> set[str]:
        """The distinct words that begin like an insult or a threat, or have a sign there that hides how they begin."""
        return {raw for raw in words if (start := raw[: STEMS[0]]) in self.starts or not start.isalnum()}

    def look_up(self, words: set[str]) -> list[tuple[str, float, str, list[str]]]:
        """What :meth:`symbol` says of the words, remembered for later texts."""
        if len(self.seen) > CACHE:
            self.seen.clear()
        for raw in words.difference(self.seen):
            self.seen[raw] = self.symbol(raw)
        return [self.seen[raw] for raw in words]

    def matches(self, text: str) -> np.ndarray:
        """Total weight of the matches of each kind."""
        out = dict.fromkeys(OUTPUTS, 0.0)
        text = text.lower()
        if any(verb in text for verb in JOINING):
            text = JOINED.sub(r"\1 \2", text)
        found = self.look_up(self.suspects(text.split()))
        held = Counter(stem for stems in {word: stems for _, _, word, stems in found if stems}.values() for stem in stems)
        if any(n > 1 for n in held.values()) or any(symbol in (INSULT, THREAT) for symbol, *_ in found):
            for clause in CLAUSE.split(text):
                words = clause.split()
                if not any(stems or symbol in (INSULT, THREAT) for symbol, _, _, stems in self.look_up(self.suspects(words))):
                    continue
                state, line = 0, []
                for raw in words:
                    symbol, weight, _, stems = self.seen.get(raw) or self.symbol(raw)
                    if stems:
                        weight = max(weight, *(self.insults[k + SEVERAL] for k in stems if held[k] > 1), 0.0)
                        symbol = INSULT if weight else WORD
                    state, said = MACHINE[state, symbol]
                    line.append(said)
                    if said in out and not said.endswith(THREAT):
                        out[said] += weight
                if THREAT in line or f"aimed {THREAT}" in line:
                    for said in aim_threats(line):
                        if said in out and said.endswith(THREAT):
                            out[said] += 1
        return np.log1p([*out.values()])


def keys(word: str) -> list[str]:
    """The word, and its stems."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words and stems that toxic documents hold far more often than chance allows, weighted by their log-odds."""

    def distinct(batches):
        for batch in batches:
            words, toxic = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                held = Counter(k for w in {EDGES.sub("", raw) for raw in set(text.lower().split())} if len(w) > 2 for k in keys(w))
                own = [*held, *(k + SEVERAL for k, n in held.items() if n > 1)]
                words += own
                toxic += [label] * len(own)
            yield pa.record_batch({"word": pa.array(words, pa.string()), "toxic": pa.array(toxic, pa.int32())})

    row = sample.agg(F.avg("label"), F.count("label")).first()
    rate = row[0] or 0.0
    if not 0 < rate < 1:
        return {}
    counts = sample.mapInArrow(distinct, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("t"), F.count("toxic").alias("n")).filter("t >= 4")
    share = F.col("t") / F.col("n")
    clean = F.col("n") - F.col("t")
    evidence = F.col("t") * F.log(share / rate) + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    # a word may be as rare as one in a million and still not get here by chance
    found = counts.withColumn("g", evidence).filter((share > 0.8) & (F.col("g") > log(1e6) - 3))
    return {r["word"]: log((r["t"] + 0.5) / (r["n"] - r["t"] + 0.5)) / 4 for r in found.collect() if r["word"] not in FUNCTION_WORDS}


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> tuple[dict[str, float], np.ndarray]:
    """Insults, and the weights of the machine's outputs with a constant, from at most ``most`` labelled documents."""
    sample = training_rows(docs, labels, "toxic", most)
    insults = learn_insults(sample)

    def read(batches):
        grammar = Grammar(insults)
        for batch in batches:
            found = [grammar.matches(t).tolist() for t in batch["text"].to_pylist()]
            yield pa.record_batch({"found": pa.array(found, pa.list_(pa.float64())), "label": batch["label"]})

    rows = sample.mapInArrow(read, "found array<double>, label int").collect()
    prior = np.array([*OUTPUTS.values(), -3.0])
    if not rows:
        return insults, prior
    x = np.array([[*r[0], 1.0] for r in rows])
    y = np.array([r[1] for r in rows], float)
    weights, hold = prior.copy(), np.diag([0.5] * len(OUTPUTS) + [0.01])
    for _ in range(30):  # Newton steps of a logistic regression that leans towards the weights above
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - hold @ (weights - prior)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, slope)
        weights += np.clip(change, -2, 2)
    return insults, weights


def score_rows(docs: DataFrame, labels: DataFrame, known: DataFrame | None, most: int) -> DataFrame:
    """``doc_id``, ``key`` (of the text) and ``score`` of every row."""
    insults, weights = fit(docs if known is None else known, labels, most)

    def score(batches):
        grammar = Grammar(insults)
        for batch in batches:
            found = np.array([grammar.matches(t or "") for t in batch["text"].to_pylist()]).reshape(-1, len(OUTPUTS))
            chance = 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -60, 60)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "key": batch["key"], "score": chance})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, key long, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None, most: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, the chance of label 1) and ``predicted`` (from 0.7) of every document.

    ``known`` holds the labelled documents' texts if ``docs`` may lack some.
    NULL and empty texts match nothing and get the score of any such text.
    Without usable labels there are no insults to match, only threats.
    """
    out = score_rows(docs, labels, known, most)
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None, most: int = 20_000) -> DataFrame:
    """The rows whose own text scores below 0.7, whatever other rows share their id or lack one."""
    gone = score_rows(docs, labels, known, most).filter("score >= 0.7").select(id_column().alias("_id"), F.col("key").alias("_key")).distinct()
    return docs.join(gone.alias("gone"), (id_column() == F.col("gone._id")) & (text_key() == F.col("gone._key")), "left_anti")
