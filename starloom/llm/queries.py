"""The operators applied to whole tables: each function takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import licences, packing, page_text, phrases, pieces, quality, repeats, simhash, toxicity, urls, vectors, whitening
from starloom.llm.common import id_remainder, labelled_sample, table

#: Scores from which a document counts as toxic, and as good enough to keep.
TOXIC_FROM = 0.3
GOOD_FROM = 0.5
#: Labelled documents of each class that a model is trained on.
EXAMPLES = 1500


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model from the labelled documents that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.where(id_remainder(F.col("doc_id"), 4) != 2)
    return toxicity.train(labelled_sample(docs, known, "toxic", EXAMPLES))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A model from the labelled documents that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.where(id_remainder(F.col("doc_id"), 3) != 1)
    return quality.train(labelled_sample(docs, known, "quality", EXAMPLES))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a quarter of the labels held out."""
    score = toxicity.toxicity(toxicity_model(spark, data_dir), F.col("text"))
    return table(spark, data_dir, "documents").select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a third of the labels held out."""
    score = quality.quality(quality_model(spark, data_dir), F.col("text"))
    return table(spark, data_dir, "documents").select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024 ids."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2, capacity=1024)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    digest, text = F.sha2("kept_bytes", 256).alias("kept_sha256"), repeats.readable(F.col("kept_bytes")).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", digest, text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents")
    both = pieces.encode_and_decode(spark, tokenizer_file("piece_bpe_32k.model"), F.col("text"))
    return docs.select("doc_id", both.alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("both.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors that share a label and nearly a direction."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.98)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    return vectors.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


#: Which sites and languages the corpus takes pages from.
URL_RULES = [
    urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(table(spark, data_dir, "pages"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector.

    A deviation past 64 bits, possible from millions of vectors on, is null.
    """
    found = whitening.whiten(table(spark, data_dir, "embeddings"), most=8)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(table(spark, data_dir, "documents"), most=5, support=100, top=2000)


#: Phrases that name a licence, and its label.
LICENCE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names or quotes."""
    found = licences.scan_licences(spark, F.col("text"), LICENCE_PHRASES)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    words, named = F.col("found.places.word"), F.col("found.places.label")
    return table(spark, data_dir, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("found.spans.label"))).alias("labels"), "found.score", "found.spans",
    )
