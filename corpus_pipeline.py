"""Turns raw documents into packed training sequences, one written stage after another.

Toxic and low-quality documents go, one document of each group of near duplicates stays, personal data
is masked, and what is left is packed. Each stage reads the Parquet table that the stage before wrote, so a
run that fails can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import packing, personal_data, quality, simhash, toxicity
from salesmart.llm.common import held_out
from salesmart.llm.queries import END_ID, GOOD_FROM, TOXIC_FROM, table, vocabulary
from salesmart.session import stored


def labelled(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """What models learn from, whatever documents a stage is given: the folder's documents, and labels not held out."""
    return table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold. NULL texts count as empty and stay."""
    model = toxicity.fit_toxicity(*labelled(spark, sf_dir))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; all of them if the folder has no labelled document."""
    model = quality.fit_quality(*labelled(spark, sf_dir))
    if not model.fitted:
        return docs
    return docs.where(quality.quality_score(model, F.col("text")) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group.

    Rows that repeat an id stay if their texts differ; rows without id all stay.
    """
    groups = simhash.near_duplicates(docs, shingle=4, most_bits=4)
    ids = groups.groupBy("id").agg(F.min("component").alias("component"), F.count(F.lit(1)).alias("rows"))
    first = stored(ids.where("id = component").select("id", "rows"), "first-documents")

    def named_by(ids: DataFrame) -> DataFrame:
        return docs.alias("docs").join(ids.alias("first"), F.col("docs.doc_id") == F.col("first.id"), "left_semi")

    repeated = first.where("rows > 1")
    kept = named_by(first)
    if not repeated.isEmpty():  # else no text needs comparing
        kept = named_by(first.where("rows = 1")).unionByName(named_by(repeated).dropDuplicates(["doc_id", "text"]))
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    tagger = personal_data.train_tagger(docs)
    masked = docs.withColumn("text", personal_data.redacted(tagger, F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
