"""The text and vector operators over the tables of one folder, with the parameters used in production.

Each function takes the session and a folder holding ``documents.parquet`` and its sister tables. Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names on the submitting machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    embedding_links,
    licenses,
    mixing,
    nearest,
    packing,
    personal_data,
    quality,
    segmentation,
    simhash,
    token_counts,
    toxicity,
)
from salesmart.llm.common import held_out
from salesmart.llm.encoding import read_vocabulary
from salesmart.llm.vectors import usable
from salesmart.session import scratch_folder

#: Ends each packed document, in the word-piece vocabulary.
END_ID = 2
TOKEN_LIMIT = 512
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies, and a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    cache = scratch_folder(spark, "token-count-cache")
    counts = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), cache)
    return counts.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scores = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return _scored(docs, toxicity.toxicity_score(model, F.col("text")), TOXIC_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out("doc_id")))
    return _scored(docs, quality.quality_score(model, F.col("text")), GOOD_FROM)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, most_bits=4)
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), bits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = table(spark, folder, "documents")
    tagger = personal_data.train_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_spans(tagger, F.col("text")).alias("found"))
    kinds = F.array(*(F.lit(kind) for kind in personal_data.KINDS))
    base, every = F.col("found.base"), F.array_sort(F.concat("found.base", "found.added"))
    said = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ","
    )
    number = lambda k: F.size(F.filter(every, lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(number(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
        F.sha2(said(base), 256).alias("base_sha256"),
        said(every).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license that each document is, and those that its lines name."""
    return licenses.scan_licenses(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product of 8-bit fractions."""
    rows = table(spark, folder, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = nearest.largest_inner_products(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding to others of its label, its group, and whether it is the one to keep."""
    links = embedding_links.link_vectors(table(spark, folder, "embeddings"), threshold=0.98)
    return links.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document: score, pieces, a checksum of the ids, whether they restore it."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    scores = segmentation.rank_scores(model)
    ways = segmentation.best_segmentations(table(spark, folder, "documents"), model, n=3, scores=scores)
    return ways.select(F.col("id").alias("doc_id"), "rank", "score", "n_pieces", F.crc32("token_ids").alias("ids_crc32"), "restored")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source in the proportions 5, 2 and 1: words taken of each, and where it first appears."""
    copies = mixing.mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1], most_passes=3)
    documents = copies.groupBy("row", F.col("id").alias("doc_id"), "size", "source_size", "target")
    return documents.agg(F.sum("words").alias("taken"), F.min("place").alias("first_place")).drop("row")
