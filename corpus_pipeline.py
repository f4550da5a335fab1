"""A corpus pipeline: raw documents in, token ids of a clean and balanced corpus out.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps, with
their columns; the last returns the encoded corpus. Between stages the documents are
written as Parquet and read again, so a stage never recomputes the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import bpe_codec, language_id, line_dedup, shingle_join, source_mix
from flightlens.llm.common import for_join, small_batches_to_python, stored, table
from flightlens.llm.queries import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, which fills in a missing ``lang``. Texts without
    letters go. If no document says its language, all texts with letters stay as they are."""
    small_batches_to_python(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), language_id.predict(docs, model)["lang"].alias("found"))
    lang = F.coalesce("row.lang", "found").alias("lang")
    return (rows.where(F.col("found") != language_id.UNKNOWN)
            .select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; emptied ones go."""
    kept = line_dedup.drop_shared_lines(docs).where(F.btrim("kept.text", F.lit(line_dedup.WHITE_SPACE)) != "")
    return kept.select(*[F.col("kept.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, of those with the smallest id, of each group of near copies. Rows are told
    apart by id and text, so rows with equal ids, or without one, are compared as well."""
    small_batches_to_python(spark)
    name = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"))
    groups = shingle_join.near_duplicates(rows, key="name", text="row.text").where("name <=> component_id")
    chosen = stored(groups.groupBy("name").agg(F.count("*").alias("n")), "representatives")
    single = rows.join(for_join(chosen.where("n = 1").select("name")), "name", "left_semi")
    equal = rows.join(for_join(chosen.where("n > 1").select("name")), "name", "left_semi").dropDuplicates(["name"])
    return single.unionByName(equal).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice. Rows with
    equal ids and texts are taken equally often."""
    small_batches_to_python(spark)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("name"))
    mixed = source_mix.mix(rows, key="name", text="row.text", source="row.source").where("copies > 0")
    taken = stored(mixed.groupBy("name").agg(F.max("copies").alias("copies")), "mix")
    return rows.join(taken, "name").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, decoded_sha256)``: token ids packed as unsigned 32-bit
    integers, and a digest of the bytes they decode to, to compare with the text's."""
    small_batches_to_python(spark)
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    # Stored in between, so that a task needs one Python worker at a time.
    encoded = stored(bpe_codec.encode_documents(docs, ranks), "token-ids")
    decoded = bpe_codec.decode_documents(encoded, ranks)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("data", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("bpe_codec", encode_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
