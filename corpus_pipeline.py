"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written and read again as the next stage's documents. The folder's documents
and labels train the classifiers; everything else depends on ``docs`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import packing, quality, queries, repeats, simhash, toxicity
from starloom.llm.common import table, text_session, written

#: Shared passages from this many bytes on are removed. In good documents, 51 words
#: take at least 238 bytes in English, 246 in French, 252 in Spanish and 261 in German.
PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    score = toxicity.toxicity(queries.toxicity_model(spark, data_dir), F.col("text"))
    return docs.where(score < queries.TOXIC_FROM)


def without_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    score = quality.quality(queries.quality_model(spark, data_dir), F.col("text"))
    return docs.where(score >= queries.GOOD_FROM)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    text_session(spark)
    return simhash.keep_one(docs, radius=4, words=4)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere in what is left."""
    text_session(spark)
    found = repeats.remove_repeats(docs, length=PASSAGE_BYTES)
    kept = found.withColumn("text", repeats.readable(F.col("kept_bytes")))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 1024 ids."""
    text_session(spark)
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2, capacity=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, applied to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
