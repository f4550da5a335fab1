"""Removal of lines that several documents share.

Documents arrive in batches of ascending id. The hashes of all lines seen so far lie in
sorted runs, each with the document that owns the line. A new batch is merge-joined with
the runs: lines found there belong to an earlier document; the others become a new run.
When a level holds ``fanout`` runs they are merged into one run of the next level, so a
line is rewritten only about log(batches) times and the number of runs stays small.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.common import stored, work_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH = ["hash_a", "hash_b"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


@contextmanager
def sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let plans made meanwhile rely on the order of rows in bucketed tables with one file
    for each bucket; otherwise Spark sorts them again."""
    setting = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class LineRuns:
    """Sorted runs of ``(hash_a, hash_b, owner)`` in levels. Each is a table bucketed and
    sorted by hash, so a merge join reads it as it lies, without a shuffle or a sort."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def look_up(self, lines: DataFrame) -> DataFrame:
        """``(hash_a, hash_b, first, last, owner)`` for each line of a batch: its first and
        last document there, and the owner if a run has the line."""
        found = lines.groupBy(*HASH).agg(F.min("document").alias("first"), F.max("document").alias("last"))
        found = found.withColumn("owner", F.expr("if(false, first, null)"))
        for run in (run for level in self.levels for run in level):
            held = run.select(*HASH, F.col("owner").alias("holder")).hint("merge")
            found = found.join(held, HASH, "left").select(*HASH, "first", "last", F.coalesce("owner", "holder").alias("owner"))
        return found

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch ``(document, hash_a, hash_b)`` whose documents come after all
        earlier ones. Returns ``(hash_a, hash_b, owner)`` for the lines of the batch that
        more than one document holds."""
        spark = lines.sparkSession
        with sorted_buckets(spark):
            path = self._write(self.look_up(lines))
        found = self._run(spark, path)
        self._push(found.where("owner is null").select(*HASH, F.col("first").alias("owner")), 0)
        # Read as plain files: in a join with buckets Spark could not split a very common line.
        found = spark.read.schema(found.schema).parquet(path)
        return (found.where("owner is not null or first < last")
                .select(*HASH, F.coalesce("owner", "first").alias("owner")))

    def _write(self, rows: DataFrame) -> str:
        """The folder of a new run made of ``rows``, which are partitioned by hash."""
        spark, name = rows.sparkSession, f"line_run_{uuid.uuid4().hex}"
        path = f"{work_folder(spark)}/corpus/{name}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, *HASH).sortBy(*HASH).option("path", path).saveAsTable(name)
        return path

    def _run(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.table(path.rsplit("/", 1)[1])

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            buckets = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            path = self._write(merged.repartition(buckets, *HASH))
            self._push(self._run(merged.sparkSession, path), level + 1)


def _bounds(docs: DataFrame, key: str, batches: int) -> list:
    """Keys between which about equal numbers of rows lie, ``batches - 1`` at most."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(key).alias("id")).where("id is not null").repartitionByRange(ranges, "id")
    last = [r["last"] for r in ids.groupBy(F.spark_partition_id().alias("range")).agg(F.max("id").alias("last")).orderBy("range").collect()]
    return [last[i * len(last) // batches - 1] for i in range(1, batches) if i * len(last) >= batches]


def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.DataFrame:
    kept, lines, dropped = [], [], []
    for text, drop in zip(texts, positions, strict=True):
        parts, gone = text.split("\n"), set() if drop is None else set(drop)
        kept.append("\n".join(x for i, x in enumerate(parts) if i not in gone) if gone else text)
        lines.append(len(parts))
        dropped.append(len(gone))
    return pd.DataFrame({"text": kept, "n_lines": lines, "n_dropped": dropped})


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      least_characters: int = 10, batches: int = 4) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with the struct ``kept (text, n_lines,
    n_dropped)``: the text that stays, and its number of lines before and of those dropped.

    Lines are compared by :func:`line_key`. A line whose key has ``least_characters`` or
    more and occurs in several documents stays only in the document with the smallest id,
    with all its repeats there. Rows with equal ids count as one document; a null id comes
    after all others. A null or empty text is one empty line. ``batches`` is the number of
    parts in which the table is taken in; it does not change the result.
    """
    # Rows with equal ids may differ in text, so a row is known by both.
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id")).alias("document"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = rows.select("document", F.xxhash64("text").alias("version"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= least_characters)
    lines = stored(lines.select("document", "version", "position", F.xxhash64("line").alias("hash_a"),
                                F.xxhash64(F.lit(1), "line").alias("hash_b")), "lines")
    part = F.lit(0)
    for bound in _bounds(docs, key, batches):
        part = part + F.when(F.col("document.none") | (F.col("document.id") > F.lit(bound)), 1).otherwise(0)

    runs, drops = LineRuns(), []
    for i in range(batches):
        batch = lines.where(part == i)
        shared = runs.add(batch)
        drops.append(batch.join(shared, HASH).where(F.col("document") != F.col("owner"))
                     .select("document", "version", "position"))
    gone = (reduce(DataFrame.unionByName, drops).groupBy("document", "version")
            .agg(F.collect_set("position").alias("positions")))
    joined = rows.withColumn("version", F.xxhash64("text")).join(gone, ["document", "version"], "left")
    without_lines = F.pandas_udf(_without_lines, "text string, n_lines long, n_dropped long")
    return joined.select("row", without_lines("text", "positions").alias("kept"))
