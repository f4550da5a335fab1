"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with the row that owns each digest. New
rows are reduced to one for each digest, those that the index knows are removed by a merge
anti-join, which does not move the index, and the others are appended. Only DataFrame
functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.common import lower_ascii, stored, work_folder

#: Groups with more than this share of all rows are joined by broadcast, so that their rows
#: stay where they are. There are at most 1 / HOT of them.
HOT = 0.001


class DigestIndex:
    """The table ``name`` with columns ``digest, owner``. It is created when rows are first
    added, in ``location`` if given, and outlives the session if the session's catalog does.
    An added batch that stopped half-way can be added again."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name, self.location = spark, name, location

    @classmethod
    def new(cls, spark: SparkSession) -> DigestIndex:
        """An empty index in the session's shared work folder."""
        name = f"text_digests_{uuid.uuid4().hex}"
        return cls(spark, name, f"{work_folder(spark)}/corpus/{name}")

    def owners(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, rows: DataFrame) -> None:
        """Take in ``(digest, owner)`` rows. Of equal digests the greatest owner counts, but
        an owner that the index has already stays."""
        new = rows.groupBy("digest").agg(F.max("owner").alias("owner"))
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if self.spark.catalog.tableExists(self.name):
            new = new.join(self.owners().hint("merge"), "digest", "left_anti")
            buckets = int(self.spark.sql(f"DESCRIBE EXTENDED {self.name}").where("col_name = 'Num Buckets'").first()["data_type"])
        writer = new.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest").mode("append")
        if self.location:
            writer = writer.option("path", self.location)
        writer.saveAsTable(self.name)


def text_digest(text: str) -> Column:
    """The SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(F.col(text), F.lit(""))), 256))


def mark_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text",
                deliveries: int = 4) -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are identical after lower-casing A-Z. Of equal texts that the
    index does not know yet, the row with the greatest key stays, of rows with equal keys one;
    a null key comes before all others. Texts that the index knows stay with their owner.
    ``group_size`` counts the rows of ``docs`` with the text. The table is taken in by that many
    ``deliveries``, greatest keys first; their number does not change the result.
    """
    spark = docs.sparkSession
    rows = docs.select(text_digest(text).alias("digest"), F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("owner"))
    rows = stored(rows, "digests")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, F.col("owner.key").desc_nulls_last())
    ordered = stored(ordered.withColumn("part", F.floor(F.spark_partition_id() * F.lit(deliveries) / ranges)), "ordered-digests")
    for part in range(deliveries):
        index.add(ordered.where(F.col("part") == part).select("digest", "owner"))

    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(sizes.join(index.owners().withColumnRenamed("owner", "keep"), "digest"), "digest-groups")
    hot = F.broadcast(groups.where(F.col("group_size") > HOT * rows.count()))
    found = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(groups, "digest"))
    return found.select(F.col("owner.key").alias(key), F.col("keep.key").alias("keep_id"), "group_size",
                        F.col("owner").eqNullSafe(F.col("keep")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
