"""Loading raw records into tables: exact-duplicate collapse, the current
version of each flight, the typed table, and two restartable incremental
jobs (append by arrival, upsert of revisions).

Incremental jobs keep their progress as a high-water mark of ``loaded_at``
committed after the data of each run. A run that stops before its commit is
redone in full on restart, into the same run folder, so nothing is loaded
twice and nothing is skipped.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.flights import not_header
from flightlens.functions.text import int32_or_null
from flightlens.operators.versions import count_copies, latest_per_key
from flightlens.schema import (
    DELIVERY,
    FLIGHT_KEY,
    LAYOUT,
    RECORD_SCHEMA,
    TEXT_FIELDS,
    TYPED_SCHEMA,
    timestamp_output,
)
from flightlens.session import job_dir, new_dir
from flightlens.sources.tables import DEFAULT_START_YEAR, read_flight_records
from flightlens.sources.tables import scan_year_range as _scan_year_range


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_records(spark, folder)


# ---------------------------------------------------------------- batch views

def scan_year_range(spark: SparkSession, folder: str, start_year: int = DEFAULT_START_YEAR,
                    num_years: int = 5) -> DataFrame:
    """Every record of ``num_years`` consecutive yearly files, chosen by file
    name (never by the Year field), repeats kept. A listed file with no rows
    or ``num_years <= 0`` is an error."""
    return timestamp_output(_scan_year_range(_records(spark, folder), num_years, start_year))


def dedup_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once with identical content (all 31 columns,
    nulls equal) collapsed to one, with the number of copies."""
    r = _records(spark, folder)
    return timestamp_output(count_copies(r.select(*LAYOUT, *DELIVERY)))


def latest_versions(records: DataFrame) -> DataFrame:
    """Per natural flight key, the row with the greatest ``loaded_at``; among
    rows tied there, the greatest by the 29 fields in layout order."""
    rows = records.where(not_header()).select(*LAYOUT, *DELIVERY)
    return latest_per_key(rows, FLIGHT_KEY, ["loaded_at", *LAYOUT])


def latest_flight_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of each flight: its latest delivered version."""
    return timestamp_output(latest_versions(_records(spark, folder)))


def typed_columns() -> list[Column]:
    """Typed projection of raw records: 'NA' and null become null, integer
    fields keep 32-bit integer text as int (else null), text fields are
    unchanged, delivery columns are copied."""
    cols = []
    for c in LAYOUT:
        if c in TEXT_FIELDS:
            cols.append(F.when(F.col(c) != "NA", F.col(c)).alias(c))
        else:
            cols.append(int32_or_null(c).alias(c))
    return cols + [F.col(c) for c in DELIVERY]


def typed_records(records: DataFrame) -> DataFrame:
    """Non-header raw records as the typed flight table (repeats kept)."""
    return records.where(not_header()).select(*typed_columns())


def typed_flight_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Raw records loaded into the typed flight table at ``target``, whose files are partitioned by
    Year and Month, and the table read back. Without a target the table is a new one in the
    session's shared work folder."""
    target = target or new_dir(spark, "typed_flight_table", folder)
    write_typed_flight_table(typed_records(_records(spark, folder)), target)
    return read_typed_flight_table(spark, target)


# ---------------------------------------------------------------- versioned tables
#
# A table is a folder with `rows/load=<n>`, the rows of each load, and `live/load=<n>`,
# which says for every part of the table which load holds its current rows. Writing
# `live` commits a load. Nothing is overwritten before, so a stopped load changes nothing
# and is simply redone.

LIVE_SCHEMA = "part string, from_load int, load int"


def _live_parts(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The current ``(part, from_load)`` rows of a table and its last committed load."""
    live = _readable(spark, f"{path}/live", schema=LIVE_SCHEMA)
    last = live.agg(F.max("load")).first()[0] if live is not None else None
    if last is None:
        return None, 0
    return live.where(F.col("load") == last).select("part", "from_load"), last


def _write_parts(rows: DataFrame, path: str, by: list[str]) -> None:
    """Make ``rows`` the current rows of their parts (column ``part``). Other parts
    stay as they are. Rows equal in ``by`` should come in few partitions, as each
    writes its own file."""
    spark = rows.sparkSession
    live, last = _live_parts(spark, path)
    folder = f"{path}/rows/load={last + 1}"
    rows.write.partitionBy(*by).mode("overwrite").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select("part").distinct()
    parts = written.withColumn("from_load", F.lit(last + 1))
    if live is not None:
        parts = parts.unionByName(live.join(written, "part", "left_anti"))
    parts.coalesce(1).write.mode("overwrite").parquet(f"{path}/live/load={last + 1}")


def _read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table, with their ``part``."""
    live, _ = _live_parts(spark, path)
    fields = [*schema.fields, T.StructField("part", T.StringType()), T.StructField("load", T.IntegerType())]
    if live is None:
        return spark.createDataFrame([], T.StructType(fields[:-1]))
    rows = spark.read.schema(T.StructType(fields)).parquet(f"{path}/rows")
    live = live.withColumnRenamed("from_load", "load")
    return rows.join(live, ["part", "load"], "left_semi").select(*schema.names, "part")


def write_typed_flight_table(typed: DataFrame, path: str) -> None:
    """Load whole yearly files into the typed table, whose files are partitioned by
    Year and Month. The rows of each loaded file replace all earlier rows of that
    file, including those without a year and of months that it no longer has; other
    files' rows stay. A stopped load changes nothing."""
    part = F.coalesce("source_file", F.lit(""))
    rows = typed.withColumn("part", part).hint("rebalance", "Year", "Month")
    _write_parts(rows, path, ["Year", "Month"])


def read_typed_flight_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_parts(spark, path, TYPED_SCHEMA).drop("part")


# ---------------------------------------------------------------- progress marks

def _readable(spark: SparkSession, path: str, fmt: str = "parquet", schema=None):
    """The DataFrame at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


COMMIT_SCHEMA = "run long, mark string, rows long"


def committed_runs(spark: SparkSession, target: str) -> list[dict]:
    """Commit records of the finished runs of an incremental job, oldest first
    (for inspection; the jobs themselves read only the last one)."""
    marks = _readable(spark, f"{target}/_commits", "json", COMMIT_SCHEMA)
    if marks is None:
        return []
    return sorted((r.asDict() for r in marks.collect()), key=lambda d: d["run"])


def last_commit(spark: SparkSession, target: str) -> dict | None:
    """The commit record of the latest finished run, or None before the first.
    One aggregate row, however long the commit log grows."""
    marks = _readable(spark, f"{target}/_commits", "json", COMMIT_SCHEMA)
    if marks is None:
        return None
    row = marks.agg(F.max(F.struct("run", "mark", "rows")).alias("c")).first()["c"]
    return None if row is None else row.asDict()


def _commit(spark: SparkSession, target: str, run: int, mark: str, rows: int) -> None:
    record = json.dumps({"run": run, "mark": mark, "rows": rows})
    (spark.createDataFrame([(record,)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{target}/_commits/run={run:06d}"))


def _pending(records: DataFrame, mark: str | None, until: str | None) -> DataFrame:
    batch = records.where(not_header())
    ts = F.col("loaded_at")
    if mark is not None:
        batch = batch.where(ts > F.lit(mark).cast("timestamp_ntz"))
    if until is not None:
        batch = batch.where(ts <= F.lit(until).cast("timestamp_ntz"))
    return batch


def _batch_bounds(batch: DataFrame) -> tuple[str | None, int]:
    row = batch.agg(F.max("loaded_at").cast("string").alias("m"),
                    F.count(F.lit(1)).alias("n")).first()
    return row["m"], int(row["n"])


# ---------------------------------------------------------------- append by arrival

def load_new_arrivals(spark: SparkSession, records: DataFrame, target: str,
                      until: str | None = None) -> dict | None:
    """One run of the incremental load: type the non-header rows delivered
    after the committed mark (and at or before ``until``), append them as run
    folder ``<target>/data/load_run=<n>`` partitioned by Year and Month, then
    commit the new mark. Rows with equal ``loaded_at`` always fall in the same
    run. Returns the commit record, or None when nothing is new."""
    last = last_commit(spark, target)
    mark = last["mark"] if last else None
    run = (last["run"] + 1) if last else 1
    batch = _pending(records, mark, until).select(*typed_columns())
    new_mark, n = _batch_bounds(batch)
    if new_mark is None:
        return None
    batch = batch.where(F.col("loaded_at") <= F.lit(new_mark).cast("timestamp_ntz"))
    (batch.hint("rebalance", "Year", "Month").write.partitionBy("Year", "Month")
     .mode("overwrite").parquet(f"{target}/data/load_run={run:06d}"))
    _commit(spark, target, run, new_mark, n)
    return {"run": run, "mark": new_mark, "rows": n}


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The committed content of an incremental load (uncommitted run folders
    left by a stopped run are ignored)."""
    last = last_commit(spark, target)
    schema = T.StructType(TYPED_SCHEMA.fields + [T.StructField("load_run", T.IntegerType())])
    if not last:
        return spark.createDataFrame([], TYPED_SCHEMA)
    data = spark.read.schema(schema).parquet(f"{target}/data")
    return data.where(F.col("load_run") <= last["run"]).select(*TYPED_SCHEMA.names)


def incremental_load_by_arrival(spark: SparkSession, folder: str,
                                target: str | None = None) -> DataFrame:
    """Append newly delivered records to the typed flight table in arrival
    order and return the table. Each call is one run that loads whatever
    arrived since the stored mark; a second call over unchanged input loads
    nothing."""
    target = target or job_dir(spark, "incremental_load_by_arrival", folder)
    load_new_arrivals(spark, _records(spark, folder), target)
    return timestamp_output(read_loaded(spark, target))


# ---------------------------------------------------------------- upsert of revisions

def _month_part() -> Column:
    """The part of a raw row: its year and month texts, null and empty kept apart."""
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    return F.concat(text("Year"), F.lit("|"), text("Month"))


def upsert_current(spark: SparkSession, rows: DataFrame, data: str) -> None:
    """Merge raw record ``rows`` into the current-flights table at ``data``: per
    natural key the greatest (loaded_at, fields) wins.

    Only the months that the rows touch are read and written again, as a new load
    that takes effect when it is complete. The merge is a maximum, so applying the
    same rows twice, or again after a stop, leaves the table unchanged."""
    rows = rows.where(not_header()).select(*LAYOUT, *DELIVERY).withColumn("part", _month_part())
    touched = rows.select("part").distinct()
    current = _read_parts(spark, data, RECORD_SCHEMA).join(touched, "part", "left_semi")
    merged = latest_per_key(current.unionByName(rows),
                            [*FLIGHT_KEY, "part"], ["loaded_at", *LAYOUT], together=["part"])
    _write_parts(merged, data, ["part"])


def read_upserted(spark: SparkSession, data: str) -> DataFrame:
    """The current-flights table that :func:`upsert_current` keeps at ``data``."""
    return _read_parts(spark, data, RECORD_SCHEMA).drop("part")


def merge_new_deliveries(spark: SparkSession, records: DataFrame, target: str,
                         until: str | None = None) -> dict | None:
    """One upsert run: merge the deliveries after the committed mark (and at
    or before ``until``) into ``<target>/data`` with :func:`upsert_current`,
    then commit the new mark. Returns the commit record, or None when
    nothing is new."""
    last = last_commit(spark, target)
    mark = last["mark"] if last else None
    run = (last["run"] + 1) if last else 1
    batch = _pending(records, mark, until).select(*LAYOUT, *DELIVERY)
    new_mark, n = _batch_bounds(batch)
    if new_mark is None:
        return None
    batch = batch.where(F.col("loaded_at") <= F.lit(new_mark).cast("timestamp_ntz"))
    upsert_current(spark, batch, f"{target}/data")
    _commit(spark, target, run, new_mark, n)
    return {"run": run, "mark": new_mark, "rows": n}


def read_current_flights(spark: SparkSession, target: str) -> DataFrame:
    """The current-flights table maintained by :func:`merge_new_deliveries`."""
    if not last_commit(spark, target):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return read_upserted(spark, f"{target}/data")


def merge_flight_revisions(spark: SparkSession, folder: str,
                           target: str | None = None) -> DataFrame:
    """Maintain the current-flights table by upserting each delivery (newer
    versions replace older ones per natural key) and return it."""
    target = target or job_dir(spark, "merge_flight_revisions", folder)
    merge_new_deliveries(spark, _records(spark, folder), target)
    return timestamp_output(read_current_flights(spark, target))
