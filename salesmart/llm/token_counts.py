"""Token counts of documents with a cache of counts by content digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import word_encoder
from salesmart.session import stored

CACHE = "version string, digest binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, NULL being the empty text.

    Byte-level vocabularies count every difference in case, white space or accents, so nothing else
    may be normalised away.
    """
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def count_tokens(
    docs: DataFrame, vocabulary: str, cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of tokens of every whole text: (id, digest, n_bytes, n_tokens).

    ``vocabulary`` is the text of a tokenizers JSON file, ``cache`` a folder that all executors reach.
    Counts are stored there by content digest and vocabulary digest. Texts whose counts are missing are
    encoded once each, however many copies there are, and their counts appended, so a later run over
    grown data encodes only new texts. A run that stops before its append is simply repeated; two runs
    at once may store a count twice, which does no harm.

    A NULL text counts as empty (0 tokens). Repeated rows give repeated rows, NULL ids stay NULL, an
    empty table gives no rows, and all other columns are ignored.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(vocabulary.encode()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
        return counts.select(F.col("digest").alias("known_digest"), "n_tokens")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), content_digest(F.col(text_col)).alias("digest"), text.alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary, len)
        for rows in batches:
            counts = [sum(encoder.parts(text.as_py())) for text in rows.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), rows.column(0).cast(pa.binary()), pa.array(counts, pa.int64())],
                names=["version", "digest", "n_tokens"],
            )

    missing = (
        texts.select("digest", "text")
        .join(known(), F.col("digest") == F.col("known_digest"), "left_anti")
        .dropDuplicates(["digest"])
    )
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    counts = stored(known().dropDuplicates(["known_digest"]), "token-counts")  # so that a join can split a hot text
    return (
        texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(counts, F.col("digest") == F.col("known_digest"), "left")
        .select("id", "digest", "n_bytes", "n_tokens")
    )
