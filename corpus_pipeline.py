"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept.  Stages are written as Parquet
and read again, so a run can go on after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.llm.jobs import SOURCE_WEIGHTS, table, tokenizer_path
from orderdeck.llm.mixing import mix
from orderdeck.llm.packing import pack
from orderdeck.llm.repeats import remove_repeats
from orderdeck.llm.simhash import one_of_each_group
from orderdeck.llm.toxicity import without_toxic
from orderdeck.session import materialize, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go.  The grammar learns from the labelled documents of the folder."""
    return without_toxic(docs, table(spark, sf_dir, "labels"), table(spark, sf_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out; ``n_chars`` counts what is left."""
    return remove_repeats(docs, texts=True).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its ``slot`` in a stream that follows the sources' target weights."""
    return mix(docs, SOURCE_WEIGHTS).orderBy("slot", "place").drop("block_no", "place")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4,096 tokens, which follow the mix from stretch to stretch."""
    return pack(docs, tokenizer_path(), leading="slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_dir(spark, f"corpus-{name}"))
    return docs
