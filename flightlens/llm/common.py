"""Helpers that the corpus operators share: tables, stored results, text slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, and where
    that is unset, a folder in the warehouse."""
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_corpus_work").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared work folder and
    read back. This cuts lineage, survives lost executors and gives the planner
    the true size of an intermediate result."""
    spark = df.sparkSession
    path = f"{work_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches_to_python(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of 4 MB, unless it sets a size itself.
    Spark's own limit lets a few batches of long texts take hundreds of megabytes of an executor."""
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, 4 << 20)


def for_join(rows: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Stored narrow rows marked for broadcast if they are few (some 10 MB), so that long
    texts on the other side of a join stay where they are. More rows join by a shuffle."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def slices(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices of a batch whose sizes add up to about ``most``, so
    that arrays made from a slice stay small; a larger single item is a slice of
    its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def integer_vectors(vectors: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """``vectors`` with the column replaced by ``floor(scale * x)`` of each component, as
    integers. Rows whose vector is null or empty, or has a component that is null, not finite or
    above 2**20 when scaled, are left out; products of the others add up exactly in doubles."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= 2**20 / scale)
    rows = vectors.withColumn(vector, F.col(vector).cast("array<double>"))
    rows = rows.where(F.coalesce((F.size(vector) > 0) & F.forall(vector, usable), F.lit(False)))
    return rows.withColumn(vector, F.transform(vector, lambda x: F.floor(x * scale).cast("int")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of vectors of one width as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def words_pattern() -> str:
    """A word is a run of characters other than ASCII white space."""
    return "[^\\x20\\x09-\\x0D]+"


def word_count(text: str):
    """Column: the number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(words_pattern())), F.lit(0)).cast("long")
