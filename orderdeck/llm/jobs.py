"""Jobs over a folder of text tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.llm.bpe import decode_ids, encode_texts
from orderdeck.llm.mixing import mix
from orderdeck.llm.outliers import judge_statistics
from orderdeck.llm.packing import pack
from orderdeck.llm.pages import extract_pages
from orderdeck.llm.phrases import mine_phrases
from orderdeck.llm.quality import score_quality
from orderdeck.llm.repeats import remove_repeats
from orderdeck.llm.runs import periodic_runs
from orderdeck.llm.simhash import near_duplicates
from orderdeck.llm.toxicity import score_toxicity
from orderdeck.llm.vectors import nearest_vectors

#: Target weights of the training mix; sources not named here share the smallest one.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.08, "src2": 0.08, "src3": 0.08, "src4": 0.035}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    return judge_statistics(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings that an earlier one holds."""
    return remove_repeats(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, as the labelled ones are marked."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, root, "pages"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a stream that follows the target weights."""
    return mix(table(spark, root, "documents").select("doc_id", "source", "n_chars"), SOURCE_WEIGHTS)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, as the labelled ones are marked."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences."""
    return pack(table(spark, root, "documents"), tokenizer_path())


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text that they decode to."""
    encoded = encode_texts(table(spark, root, "documents"), tokenizer_path(), carry=["doc_id"])
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(counted, tokenizer_path(), carry=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most repeats, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, carry=["doc_id"])
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), more)
    line = lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return mine_phrases(table(spark, root, "documents"))
