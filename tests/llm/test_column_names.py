"""Documents whose further columns are named like those that the operators use inside."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from orderdeck.llm.mixing import mix, shares
from orderdeck.llm.quality import score_quality
from orderdeck.llm.simhash import one_of_each_group
from orderdeck.llm.toxicity import score_toxicity, without_toxic

NAMES = ("label", "_id", "_key", "_source", "_order", "_run", "_nth", "key", "bits")


def documents(spark):
    """Made-up texts; two are alike."""
    rows = [(i, f"the kettle number {i if i else 1} is on the stove and sings about tea {i * i}", f"src{i % 2}") for i in range(40)] + [(40, "same text here today", "src0"), (41, "same text here today", "src1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *[F.lit("x").alias(c) for c in NAMES])


def test_other_columns_do_not_clash(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    assert score_quality(docs, labels).count() == 42
    assert score_toxicity(docs, labels).count() == 42
    assert without_toxic(docs, labels).columns == docs.columns
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {40} and kept.filter("doc_id = 41").count() == 0
    mixed = mix(docs, {"src0": 0.5, "src1": 0.5})
    assert mixed.columns == [*docs.columns, "block_no", "slot", "place"] and mixed.count() == 42


def test_weights_written_as_thirds_are_exact():
    slots = shares({"a": 1 / 3, "b": 2 / 3})
    assert slots == {"a": 1, "b": 2} and Fraction(slots["a"], sum(slots.values())) == Fraction(1, 3)
