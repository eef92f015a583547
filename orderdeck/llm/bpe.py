"""Byte-pair encoding of whole texts, and decoding.

The words that are new to a partition are encoded together.  Their symbols lie
in one linked list, and an index maps every mergeable pair, by rank, to all its
places.  Active ranks are applied in ascending order, a block of neighbouring
ranks at a time at all its places; where several of a block fall into one piece
of text, the lowest goes first.  Every merge enters the pairs that it creates
into the index.  Pieces do not touch each other, so each gets the ids that it
gets alone.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import split_by
from orderdeck.llm.words import slices, text_lists

#: Words kept in a task's memory before it starts afresh.
CACHE = 400_000
SHIFT = 24
#: Parts into which the index splits the ranks.
BLOCKS = 256


class PairIndex:
    """Merge rules of a ``tokenizers`` file, applied to many words at once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("needs byte-pair merges over whole words, without prefixes or byte fallback")
        ids, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: Left part, right part and result of each merge, by rank.
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        born = np.full(max(ids.values()) + 1, -1)
        born[self.merges[:, 2]] = np.arange(len(pairs))
        if (born[self.merges[:, :2]].max(axis=1) >= np.arange(len(pairs))).any():
            raise ValueError("a merge must come after those that make its parts")
        keys = self.merges[:, 0] << SHIFT | self.merges[:, 1]
        self.rank = np.argsort(keys)
        self.pairs = keys[self.rank]
        self.signs, self.last_signs = np.full((2, 0x110000), -2, np.int64)
        for token, i in ids.items():
            if len(token) == 1:
                self.signs[ord(token)] = i
            if len(token) == 1 + len(ending) and token.endswith(ending):
                self.last_signs[ord(token[0])] = i
        if (self.signs[[ord(c) for c in self.tokenizer.pre_tokenizer.pre_tokenize_str("aé")[0][0]]] < 0).any():
            raise ValueError("needs a vocabulary that spells every byte")
        if [p for _, p in self.pieces(["a", "b"])] != [p for x in "ab" for _, p in self.pieces([x])]:
            raise ValueError("needs words that do not depend on the white space before them")
        self.special = special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def pieces(self, words: list[str]) -> list[tuple[int, str]]:
        """What the tokenizer merges within, after the number of its word: normalized text, cut by its own rules."""
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
        text = " ".join(words)
        text = normalizer.normalize_str(text) if normalizer else text
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        if len(gaps) != len(words) - 1:  # other white space inside a word
            return [(w, p) for w, word in enumerate(words) for _, p in (self.pieces([word]) if len(words) > 1 else [(w, p) for p, _ in cut(text)])]
        parts = cut(text)
        of = np.searchsorted(gaps, [begin for _, (begin, _) in parts])
        return [(w, p) for w, (p, _) in zip(of.tolist(), parts, strict=True) if p]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1."""
        pair = left << SHIFT | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.rank[at], -1)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and where each piece's begin, with the end of the last."""
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        cuts = np.cumsum([0, *map(len, pieces)])
        n = len(codes)
        symbols = np.append(self.signs[codes], -1)  # the last stands beside the ends of all pieces
        symbols[cuts[1:] - 1] = self.last_signs[codes[cuts[1:] - 1]]
        before, after = np.arange(-1, n), np.append(np.arange(1, n + 1), n)
        before[cuts[:-1]] = after[cuts[1:] - 1] = n
        piece = np.append(np.repeat(np.arange(len(pieces)), np.diff(cuts)), -1)
        places: list[list[tuple]] = [[] for _ in range(BLOCKS)]

        def add(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            block = rank * BLOCKS // len(self.merges)
            for k, chosen in split_by(block):
                places[k].append((at[chosen], rank[chosen]))

        add(np.arange(n))
        for block in places:
            while block:
                at, rank = map(np.concatenate, zip(*block, strict=True))
                block.clear()
                a, b, _ = self.merges[rank].T
                still = (symbols[at] == a) & (symbols[after[at]] == b)
                order = np.argsort(at[still])
                at, rank = at[still][order], rank[still][order]
                if not len(at):
                    break
                # within a piece the lowest rank comes first, and of its places the leftmost
                begins = np.flatnonzero(np.diff(piece[at], prepend=-1))
                first = np.minimum.reduceat(rank << 32 | at, begins)
                i, merged = first & 0xFFFFFFFF, first >> 32
                block.append((at, rank))
                j = after[i]
                k = after[j]
                symbols[i], symbols[j] = self.merges[merged, 2], -2
                after[i], before[k] = k, i
                add(np.concatenate([before[i][before[i] < n], i]))
        left = symbols[:n] >= 0
        return symbols[:n][left], np.append(0, np.cumsum(left))[cuts]

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit numbers; special tokens inside a word are found first."""
        marks = self.marks if self.marks and self.marks.search(" ".join(words)) else None
        marked = {w for w, word in enumerate(words) if len(word.split()) != 1 or marks and marks.search(word)}
        plain = [w for w in range(len(words)) if w not in marked]
        parts: list[tuple[int, str | int]] = [(plain[k], p) for k, p in self.pieces([words[w] for w in plain])] if plain else []
        for w in marked:
            for part in filter(None, marks.split(words[w]) if marks else [words[w]]):
                parts += [(w, self.special[part])] if part in self.special else [(w, p) for _, p in self.pieces([part])]
        distinct = list({p: None for _, p in parts if isinstance(p, str)})
        ids, cuts = self.merge(distinct) if distinct else (np.zeros(0, np.int64), [0])
        ids, cuts = ids.astype("<i4").tobytes(), [4 * c for c in cuts]
        merged = {p: ids[begin:end] for p, begin, end in zip(distinct, cuts, cuts[1:])}
        out = [b""] * len(words)
        for w, part in parts:
            out[w] += merged[part] if isinstance(part, str) else part.to_bytes(4, "little")
        return out


def encode_texts(docs: DataFrame, tokenizer: str, *, text: str = "text", ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """Add the token ids of every whole text as the column ``ids``, an array of int.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words end at white
    space.  Ids are those that the library gives without adding special tokens;
    special tokens written out in a text are recognized.  A NULL or empty text
    has no ids.  Rows are independent, so repeated ones are all kept.  All
    columns stay, or those that ``carry`` names; one that is already named
    ``ids`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in carry or docs.columns if c != ids]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def encode(batches):
        index, known = PairIndex(tokenizer), {}
        for batch in batches:
            for part in slices(batch):
                texts = [t.encode().split() for t in part["text"].to_pylist()]
                if len(known) > CACHE:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, index.encode([w.decode() for w in new]), strict=True))
                found = [b"".join(map(known.__getitem__, words)) for words in texts]
                ends = np.cumsum([0, *map(len, found)]) // 4
                lists = text_lists(pa.array(np.frombuffer(b"".join(found), np.int32)), ends)
                yield pa.record_batch({"row": part["row"], "ids": lists})

    out = rows.mapInArrow(encode, rows.select("row", F.lit(None).cast("array<int>").alias("ids")).schema)
    return out.select("row.*", F.col("ids").alias(ids))


def decode_ids(encoded: DataFrame, tokenizer: str, *, ids: str = "ids", text: str = "decoded", carry: list[str] | None = None) -> DataFrame:
    """Add the text that the tokenizer gives for the column ``ids``, special tokens included.

    No ids (or NULL) give an empty text.  Repeated rows are all kept.  All
    columns stay, or those that ``carry`` names; one that already has the name
    given by ``text`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in carry or encoded.columns if c != text]
    rows = encoded.select(F.struct(*kept).alias("row"), F.coalesce(ids, F.array().cast("array<int>")).alias("ids"))

    def decode(batches):
        index = PairIndex(tokenizer)
        library = index.tokenizer
        tokens = pa.array([library.id_to_token(i) or "" for i in range(library.get_vocab_size())])
        for batch in batches:
            lists = batch["ids"]
            if library.decoder is None:  # tokens are set side by side
                texts = pc.binary_join(text_lists(tokens.take(lists.flatten()), np.cumsum([0, *lists.value_lengths().to_numpy()])), " ")
            else:
                texts = pa.array(library.decode_batch(lists.to_pylist(), skip_special_tokens=False))
            yield pa.record_batch({"row": batch["row"], "text": texts})

    out = rows.mapInArrow(decode, rows.select("row", F.lit("").alias("text")).schema)
    return out.select("row.*", F.col("text").alias(text))
