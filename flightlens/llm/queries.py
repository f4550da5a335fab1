"""Each operator applied to its whole table, with digests in place of long results.

Every function takes the session and a folder of Parquet tables. Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    bpe_codec,
    centroid_clusters,
    digest_index,
    language_id,
    line_dedup,
    masked_lm,
    negative_search,
    page_wrappers,
    quality_rules,
    shingle_join,
    source_mix,
    token_counts,
    vector_forest,
)
from flightlens.llm.common import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a masked language model trained on all of them."""
    docs = table(spark, folder, "documents")
    return masked_lm.score(docs, masked_lm.fit(docs))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_forest.link_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing lines that an earlier document holds."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("row.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe_codec.encode_documents(table(spark, folder, "documents"), ranks)
    decoded = bpe_codec.decode_documents(encoded, ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mix of all sources takes, once or repeated."""
    return source_mix.mix(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents")).drop("lang", "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    docs = table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(docs, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Every seventh embedding has a wrong label,
    the next one of ten, as real labels have."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negative_search.hard_negatives(vectors.withColumn("label", label))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    return digest_index.mark_copies(table(spark, folder, "documents"), digest_index.DigestIndex.new(spark))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of 40 centroids."""
    return centroid_clusters.cluster_vectors(table(spark, folder, "embeddings"))
