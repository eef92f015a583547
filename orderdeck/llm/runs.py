"""Passages that repeat with a period, such as looped generations and pasted tables.

A run is a stretch of words that equals itself when moved by its period, three
times over or more, and that cannot be made longer.  Texts are laid end to end
as word numbers, each closed by a number of its own.  For every period, places
on a grid as wide as the shortest run allows are compared with the place one
period on; each run holds such a pair.

How far two places agree is answered in constant time.  Only suffixes at places
of a difference cover are sorted: for any two places, a few words ahead lie two
covered ones.  Those few words are compared directly, and the rest is the
smallest common prefix between the two in sorted order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.words import WHITE, byte_table, slices, split_words, text_buffer, text_lists

#: Every number is a difference of two of these, modulo the width.
WIDTH, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
SHORTEST, TIMES = 24, 3

_COVERED = np.isin(np.arange(2 * WIDTH) % WIDTH, COVER)
#: Words from places i and j (modulo the width) to the nearest pair of covered places.
AHEAD = np.array([[next(d for d in range(WIDTH) if _COVERED[i + d] and _COVERED[j + d]) for j in range(WIDTH)] for i in range(WIDTH)])


class CommonPrefixes:
    """How many words agree from any two places of a sequence on.

    ``texts`` numbers the text of each place.  Places of different texts may
    only be compared if every text ends with a number that no other holds.
    """

    def __init__(self, codes: np.ndarray, texts: np.ndarray):
        n = len(codes)
        self.codes = np.concatenate([codes.astype(np.int64), -1 - np.arange(WIDTH)])
        places = np.flatnonzero(_COVERED[np.arange(n) % WIDTH])
        self.number = np.zeros(n + WIDTH, np.int64)
        self.number[places] = np.arange(len(places))
        ahead = np.lib.stride_tricks.sliding_window_view(self.codes, WIDTH)[places]
        keys = np.column_stack([texts[places], ahead + WIDTH]).astype(">u4")
        _, rank = np.unique(keys.view(f"S{keys.shape[1] * 4}").ravel(), return_inverse=True)
        levels, step = [rank], len(COVER)
        while len(rank) and rank.max() < len(rank) - 1:  # twice as many words each time
            later = np.zeros(len(rank), np.int64)
            later[: max(0, len(rank) - step)] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)
            levels.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        self.smallest = [self._neighbours(order[:-1], order[1:], levels, places)]
        while (width := 1 << len(self.smallest)) <= len(order) - 1:
            row = self.smallest[-1]
            self.smallest.append(np.minimum(row[: len(row) - width // 2], row[width // 2 :]))

    def _neighbours(self, a, b, levels, places) -> np.ndarray:
        """Common prefixes of neighbours in sorted order, from the longest known agreement down."""
        a, b, same = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = (a < len(places)) & (b < len(places))
            equal = np.flatnonzero(inside)[levels[level][a[inside]] == levels[level][b[inside]]]
            a[equal] += len(COVER) << level
            b[equal] += len(COVER) << level
            same[equal] += WIDTH << level
        rest = np.flatnonzero((a < len(places)) & (b < len(places)))
        same[rest] += self._compare(places[a[rest]], places[b[rest]], np.full(len(rest), WIDTH))
        return same

    def _compare(self, i, j, most) -> np.ndarray:
        """Words that agree from ``i`` and ``j`` on, up to ``most``, one by one."""
        same = np.zeros(len(i), np.int64)
        left = np.arange(len(i))
        for k in range(WIDTH):
            left = left[most[left] > k]
            left = left[self.codes[i[left] + k] == self.codes[j[left] + k]]
            if not len(left):
                break
            same[left] += 1
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from the different places ``i`` and ``j`` on."""
        ahead = AHEAD[i % WIDTH, j % WIDTH]
        same = self._compare(i, j, ahead)
        synced = np.flatnonzero(same == ahead)
        synced = synced[np.maximum(i, j)[synced] + ahead[synced] < len(self.codes) - WIDTH]
        a, b = (self.rank[self.number[x[synced] + ahead[synced]]] for x in (i, j))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(float))[1] - 1
        for k in np.unique(level):
            row, at = self.smallest[k], level == k
            same[synced[at]] += np.minimum(row[a[at]], row[b[at] - (1 << k)])
        return same


def find_runs(codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and smallest period of every run of at least 24 words and three periods.

    ``codes`` holds word numbers; each text ends with a number that occurs once.
    Sorted by begin, then period.
    """
    n = len(codes)
    longest = int(np.bincount(texts).max()) if n else 0
    found = []
    for p in range(1, longest // TIMES + 1):
        grid = max(SHORTEST - p, (TIMES - 1) * p)
        at = np.flatnonzero(codes[: n - p : grid] == codes[p::grid]) * grid
        if len(at):
            found.append(np.column_stack([at, np.full(len(at), p)]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    at, period = np.concatenate(found).T
    common = CommonPrefixes(codes, texts)
    agree = common(at, at + period)
    _, one = np.unique(np.column_stack([period, at + agree]), axis=0, return_index=True)  # places of one stretch end together
    at, period, agree = at[one], period[one], agree[one]
    # words of a run other than its last period agree with those one period on: so many must lie before the place
    back = np.maximum(0, np.maximum(SHORTEST - period, (TIMES - 1) * period) - agree)
    first = np.searchsorted(texts, texts[at])
    fits = at - back >= first
    at, period, back, first = at[fits], period[fits], back[fits], first[fits]
    fits = common(at - back, at - back + period) >= back
    at, period, back, first = at[fits], period[fits], back[fits], first[fits]
    low, high = first, at - back
    while (low < high).any():  # the earliest begin from which all words up to the place agree
        middle = (low + high) // 2
        reaches = common(middle, middle + period) >= at - middle
        low, high = np.where(reaches, low, np.minimum(middle + 1, high)), np.where(reaches, middle, high)
    end = low + period + common(low, low + period)
    runs = np.unique(np.column_stack([low, end, period]), axis=0)
    same = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    begin, end, period = np.delete(runs, np.flatnonzero(same) + 1, axis=0).T  # of several periods of one stretch, the smallest
    order = np.lexsort([period, begin])
    return begin[order], end[order], period[order]


def periodic_runs(docs: DataFrame, *, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add the periodic runs of every whole text, and the text without their repeats.

    Words end at ASCII white space.  A run is a longest stretch of at least 24
    words that holds its smallest period three times or more.  ``runs`` lists
    start (word number from 0), length and period, by start, then period.
    ``collapsed`` holds the text's words, joined by one space, without those
    that lie in a run after its first period.

    A NULL or empty text has no runs and an empty ``collapsed``.  Texts are
    judged alone, so repeated rows all get the same result.  All columns stay,
    or those that ``carry`` names; columns already named ``runs`` or
    ``collapsed`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in carry or docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    white = byte_table(WHITE)

    def find(batches):
        for batch in batches:
            for part in slices(batch):
                cut = split_words(*text_buffer(part["text"]), white)
                codes, texts, n = cut.words.dictionary_encode(), np.arange(part.num_rows), len(cut.words)
                of = np.repeat(texts, np.diff(cut.first))
                # each text is closed by a number of its own
                closed = np.insert(codes.indices.to_numpy(), cut.first[1:], len(codes.dictionary) + texts)
                begin, end, period = find_runs(closed, np.insert(of, cut.first[1:], texts))
                text_of = np.searchsorted(cut.first[1:] + texts, begin, "left")
                begin, end = begin - text_of, end - text_of
                gone = np.bincount(begin + period, minlength=n + 1) - np.bincount(end, minlength=n + 1)
                kept = np.cumsum(gone[:n]) == 0
                collapsed = pc.binary_join(text_lists(cut.words.filter(pa.array(kept)), np.concatenate([[0], np.cumsum(kept)])[cut.first]), " ")
                runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (begin - cut.first[text_of], end - begin, period)], ["start", "length", "period"])
                yield pa.record_batch({"row": part["row"], "runs": text_lists(runs, np.searchsorted(text_of, np.arange(part.num_rows + 1))), "collapsed": collapsed})

    kind = "array<struct<start: long, length: long, period: long>>"
    out = rows.mapInArrow(find, rows.select("row", F.lit(None).cast(kind).alias("runs"), F.lit("").alias("collapsed")).schema)
    return out.select("row.*", "runs", "collapsed")
