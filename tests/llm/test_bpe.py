"""Token ids and decoded texts, against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from orderdeck.llm.bpe import PairIndex, decode_ids, encode_texts

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "word_bpe_49k.json")


def texts(n=300):
    """Made-up strings of letters, marks, other scripts and rare white space."""
    rng = random.Random(8)
    signs = "abcdeeaaééßİΑΣnt'st!?.,-0123日本語́  \x1c\x85  𝄞ﬁ\n\t <|>"
    out = ["".join(rng.choice(signs) for _ in range(rng.randrange(0, 200))) for _ in range(n)]
    return out + [None, "", "  ", "Don't <|endoftext|>stop<|startoftext|> now", "a" * 20_000, "aa " * 5000, "we'll", "we'll"]


def test_matches_the_library_on_whole_texts(spark):
    library = Tokenizer.from_file(PATH)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, PATH), PATH).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].text == text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_tokenizers_whose_words_hold_their_spaces_are_refused():
    with pytest.raises(ValueError):
        PairIndex(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_no_documents(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
