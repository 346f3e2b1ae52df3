"""Load and mart jobs that write tables, and the questions answered from written tables.

The library functions take explicit targets and write modes. The ``(spark, folder)`` functions at
the bottom run them over an input folder and write to a fresh folder under the session's shared
checkpoint folder, then answer from the tables read back.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import audit
from salesmart.operators.incremental import BATCH, append_deliveries
from salesmart.operators.keys import UNKNOWN_SIZE, Keyed
from salesmart.operators.marts import build_marts as mart_frames
from salesmart.operators.marts import stored_sums
from salesmart.operators.star import Star, build_star
from salesmart.plans.context import Warehouse, warehouse
from salesmart.schemas import MART_REVENUE_COLUMN, MART_TABLE_TYPES, STAR_TABLE_TYPES, STAR_WRITE_ORDER
from salesmart.session import scratch_folder
from salesmart.sources import csv_records, storage
from salesmart.sources.tables import read_csv_files, read_delivery_log


class KeyAuditError(RuntimeError):
    """The star has duplicate or missing surrogate keys or dangling foreign keys."""


def assert_keys_valid(star_tables: dict[str, DataFrame]) -> None:
    """Refuse to publish a star whose primary or foreign keys are violated."""
    checks = audit.check_primary_keys(star_tables).unionByName(audit.check_foreign_keys(star_tables))
    bad = checks.where(F.col("violations") > 0).collect()  # at most one row per key column
    if bad:
        details = ", ".join(f"{r.table_name}.{r.column_name}: {r.violations}" for r in bad)
        raise KeyAuditError(f"key audit failed, nothing published ({details})")


def publish_star(spark: SparkSession, star: Star, target: str, mode: str = "errorifexists") -> dict[str, str]:
    """Audit the keys of ``star`` and write its eight tables, parents before children.

    Modes are ``errorifexists`` and ``overwrite``; appending to a stored star must add only unseen
    members and keep stored keys, which ``write_star_job(..., mode="append")`` does.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"publish_star writes whole stars; use write_star_job to append (got mode {mode!r})")
    tables = star.frames()
    assert_keys_valid(tables)
    return storage.write_star_tables(spark, tables, target, mode)


def append_to_stored_star(spark: SparkSession, records: DataFrame, target: str) -> dict[str, int]:
    """Append cleaned sale records to the star stored under ``target`` as one delivery.

    Members not yet present (natural key, NULLs equal) get keys after the largest stored ones, every
    record becomes a fact after the largest ``sale_id``; stored rows never change. Returns the rows
    added per table.
    """
    stored = storage.read_tables(spark, target, STAR_WRITE_ORDER)
    star = Star({t: Keyed(df, 0, UNKNOWN_SIZE) for t, df in stored.items()})
    result = append_deliveries(star, records.withColumn(BATCH, F.lit(1)))
    typed = {t: storage.conform(result.added[t], STAR_TABLE_TYPES[t]) for t in STAR_WRITE_ORDER}
    storage.write_table_set(spark, typed, target, "append", order=STAR_WRITE_ORDER)
    return result.counts


def write_star_job(spark: SparkSession, raw: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the star of typed sale records in the given mode and count each table read back.

    ``errorifexists`` fails if any star table exists, ``overwrite`` replaces all eight, and
    ``append`` adds only unseen members and the new facts to an existing star, keeping its keys. Where no
    star table exists yet, ``append`` writes a first star; where only some exist, it fails.
    """
    cleaned = clean_sales(raw)
    missing = [t for t in STAR_WRITE_ORDER if not storage.path_exists(spark, storage.table_location(target, t))]
    if mode != "append" or len(missing) == len(STAR_WRITE_ORDER):
        publish_star(spark, build_star(cleaned), target, "errorifexists" if mode == "append" else mode)
    elif missing:
        raise FileNotFoundError(f"the star under {target} lacks {', '.join(missing)}; nothing was appended")
    else:
        append_to_stored_star(spark, cleaned, target)
    return stored_row_counts(spark, target, STAR_WRITE_ORDER)


def _count_rows(name_column: str, frames: dict[str, DataFrame], order: list[str]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [frames[t].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias(name_column), "row_count") for t in order],
    )


def stored_row_counts(spark: SparkSession, target: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from what was written."""
    return _count_rows("table_name", storage.read_tables(spark, target, tables), tables)


def run_warehouse_job(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    mode: str = "errorifexists",
    star: Star | None = None,
    sums: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Load the star and then the marts from typed sale records, and report every written table.

    The star's keys are audited before anything is written; the fourteen tables are then written as
    one unit, so a failing step leaves no partial output. A star already built from ``raw`` in this
    session may be passed in to avoid building it again, and so may the ``sums`` behind its marts.
    """
    star = build_star(clean_sales(raw)) if star is None else star
    tables = star.frames()
    assert_keys_valid(tables)
    typed = {t: storage.conform(tables[t], STAR_TABLE_TYPES[t]) for t in STAR_WRITE_ORDER}
    marts = mart_frames(star, stored_sums(star["fact_sales"]) if sums is None else sums)
    typed |= {m: storage.sorted_by_grain(storage.conform(df, MART_TABLE_TYPES[m]), storage.MART_GRAIN[m]) for m, df in marts.items()}
    order = STAR_WRITE_ORDER + list(marts)
    storage.write_table_set(spark, typed, target, mode, order=order)
    return stored_row_counts(spark, target, order)


class StoredWarehouse:
    """The star and marts of one input folder written once per session under the shared folder."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    @cached_property
    def star_location(self) -> str:
        target = scratch_folder(self.spark, "star")
        publish_star(self.spark, self.wh.star, target)
        return target

    @cached_property
    def marts_location(self) -> str:
        target = scratch_folder(self.spark, "marts")
        storage.write_mart_tables(self.spark, self.wh.marts, target)
        return target

    def star_tables(self) -> dict[str, DataFrame]:
        return storage.read_tables(self.spark, self.star_location, STAR_WRITE_ORDER)

    def mart_tables(self) -> dict[str, DataFrame]:
        return storage.read_tables(self.spark, self.marts_location, list(MART_TABLE_TYPES))


_STORED: dict[int, StoredWarehouse] = {}


def stored(spark: SparkSession, folder: str) -> StoredWarehouse:
    wh = warehouse(spark, folder)
    if id(wh) not in _STORED:
        _STORED[id(wh)] = StoredWarehouse(wh)
    return _STORED[id(wh)]


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load job: build, audit and write the star; row counts of the raw input and every table."""
    st = stored(spark, folder)
    raw = st.wh.raw.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit("raw").alias("table_name"), "row_count")
    return raw.unionByName(stored_row_counts(spark, st.star_location, STAR_WRITE_ORDER))


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw input and the stored star, with facts checked against raw rows."""
    st = stored(spark, folder)
    return audit.row_counts(st.wh.raw, st.star_tables())


def write_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star as typed tables into a new folder and count each table read back."""
    target = scratch_folder(spark, "star")
    publish_star(spark, warehouse(spark, folder).star, target)
    return stored_row_counts(spark, target, STAR_WRITE_ORDER)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Mart job: write the six marts and report row count and total revenue of each, read back."""
    return mart_totals(stored(spark, folder).mart_tables())


def mart_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count and total revenue of each mart."""
    return reduce(
        DataFrame.unionByName,
        [
            marts[m].agg(
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.sum(MART_REVENUE_COLUMN[m]).cast("decimal(20,2)").alias("total_revenue"),
            ).select(F.lit(m).alias("mart_name"), "row_count", "total_revenue")
            for m in MART_TABLE_TYPES
        ],
    )


def write_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six marts typed and report row and column counts read back."""
    target = scratch_folder(spark, "marts")
    storage.write_mart_tables(spark, warehouse(spark, folder).marts, target)
    marts = storage.read_tables(spark, target, list(MART_TABLE_TYPES))
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(m).alias("mart_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for m, df in marts.items()
        ],
    )


def write_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Store each mart sorted by its grain and report whether the stored order holds."""
    target = scratch_folder(spark, "sorted-marts")
    storage.write_mart_tables(spark, warehouse(spark, folder).marts, target)
    rows = []
    for mart in MART_TABLE_TYPES:
        location = storage.table_location(target, mart)
        rows.append((mart, storage.stored_in_order(spark, location, storage.MART_GRAIN[mart])))
    flags = spark.createDataFrame(rows, "mart_name string, sorted boolean")
    counts = _count_rows("mart_name", storage.read_tables(spark, target, list(MART_TABLE_TYPES)), list(MART_TABLE_TYPES))
    return counts.join(flags, "mart_name").select("mart_name", "row_count", "sorted")


def write_fact_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table partitioned by sale year and count each partition read back."""
    location = storage.table_location(scratch_folder(spark, "fact-by-year"), "fact_sales")
    storage.write_partitioned_by_year(stored(spark, folder).star_tables()["fact_sales"], location)
    return (
        spark.read.parquet(location)
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.col("year").cast("int").alias("year"), "row_count")
    )


def run_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job and then the mart job end to end into a new folder; counts per table."""
    wh = warehouse(spark, folder)
    return run_warehouse_job(spark, wh.raw, scratch_folder(spark, "warehouse"), star=wh.star)


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed records of the delivered CSV files, typed, with file and record number."""
    return csv_records.read_sales_csv(read_csv_files(spark, folder))


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the delivered CSV files that does not fit the typed 50-column layout."""
    return csv_records.quarantine_malformed(read_csv_files(spark, folder))


def read_csv_strict(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered records, typed; the job fails on the first malformed record."""
    return csv_records.read_csv_strict(read_csv_files(spark, folder))


def load_star_from_csv_job(spark: SparkSession, files: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Parse delivered files, quarantine malformed records, build and write the star.

    Returns row counts of the raw (well-formed) records, the quarantined ones and every star table.
    """
    checked = csv_records.validated_records(files).checkpoint(eager=True)
    good = csv_records._typed(checked.where(F.col("reason").isNull()))
    quarantined = checked.where(F.col("reason").isNotNull()).select(*csv_records.DELIVERY_KEY, "reason", "column_name")
    star = build_star(clean_sales(good))
    tables = star.frames()
    assert_keys_valid(tables)
    typed = {t: storage.conform(tables[t], STAR_TABLE_TYPES[t]) for t in STAR_WRITE_ORDER}
    typed["quarantined"] = quarantined
    order = STAR_WRITE_ORDER + ["quarantined"]
    storage.write_table_set(spark, typed, target, mode, order=order)
    raw_count = good.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit("raw").alias("table_name"), "row_count")
    return raw_count.unionByName(stored_row_counts(spark, target, ["quarantined"] + STAR_WRITE_ORDER))


def load_star_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load job from the raw CSV deliveries into a new folder; row counts per table."""
    return load_star_from_csv_job(spark, read_csv_files(spark, folder), scratch_folder(spark, "csv-star"))


def delivery_audit(history: DataFrame, files: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile the delivery log with the deliveries that arrived.

    A delivery is (file_name, delivered_at): typed history rows by (source_file, ingested_at), raw
    files by their row. Status is 'missing' (logged, absent), 'unlogged' (present, not logged),
    'unknown' (no declared count), 'mismatch' (declared differs from actual) or 'ok'. A pair logged
    twice counts with its smallest delivery_id.
    """
    arrived = history.groupBy(F.col("source_file").alias("file_name"), F.col("ingested_at").alias("delivered_at")).agg(
        F.count(F.lit(1)).alias("records")
    )
    arrived = arrived.unionByName(csv_records.count_records(files))
    arrived = arrived.groupBy("file_name", "delivered_at").agg(F.sum("records").cast("long").alias("actual_rows"))
    logged = log.groupBy("file_name", "delivered_at").agg(
        F.min_by("declared_rows", "delivery_id").cast("int").alias("declared_rows"),
        F.lit(True).alias("__logged"),
    )
    joined = arrived.withColumn("__present", F.lit(True)).join(logged, ["file_name", "delivered_at"], "full")
    status = (
        F.when(F.col("__present").isNull(), F.lit("missing"))
        .when(F.col("__logged").isNull(), F.lit("unlogged"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") != F.col("actual_rows"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name", "delivered_at", "declared_rows", F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"), status.alias("status")
    )


def audit_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return delivery_audit(wh.raw, read_csv_files(spark, folder), read_delivery_log(spark, folder))
