"""Changing a stored warehouse: marts that follow new deliveries, and deliveries taken back.

Beside its fourteen tables, a warehouse that is kept up to date this way holds the sums behind each mart and the names
of the files loaded so far. Every change is published as one unit, so tables, sums and names always fit together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators.keys import UNKNOWN_SIZE, Keyed, digest_pair, sized
from salesmart.operators.marts import MART_KEYS, build_marts, fact_sums, merge_sums, stored_sums
from salesmart.operators.star import (
    DIGEST,
    DIMENSIONS,
    FACT_ORDER,
    Star,
    named_digest,
    resolve_keys,
)
from salesmart.plans.context import warehouse
from salesmart.plans.incremental_jobs import append_csv_batches
from salesmart.plans.jobs import delivery_audit, run_warehouse_job, stored_row_counts
from salesmart.schemas import MART_GRAIN, MART_REVENUE_COLUMN, MART_TABLE_TYPES, STAR_TABLE_TYPES, STAR_WRITE_ORDER
from salesmart.session import scratch_folder, stored
from salesmart.sources import storage
from salesmart.sources.tables import read_csv_files, read_delivery_log

SUMS = {mart: f"sums_of_{mart}" for mart in MART_KEYS}
LOADED_FILES = "loaded_files"
#: Facts in a row, by key, among which equal ones are numbered at a time.
FACT_BLOCK_BITS = 17


def stored_star(spark: SparkSession, target: str) -> Star:
    return Star({t: Keyed(df, 0, UNKNOWN_SIZE) for t, df in storage.read_tables(spark, target, STAR_WRITE_ORDER).items()})


def _typed_marts(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {m: storage.sorted_by_grain(storage.conform(df, MART_TABLE_TYPES[m]), MART_GRAIN[m]) for m, df in marts.items()}


def prepare_updates(spark: SparkSession, target: str, files: DataFrame, sums: dict[str, DataFrame] | None = None) -> None:
    """Add to a stored warehouse what updates need: the sums behind its marts and the names of its ``files``.

    Sums that the caller has already are taken from ``sums``.
    """
    fact = storage.read_tables(spark, target, ["fact_sales"])["fact_sales"]
    tables = {SUMS[mart]: sums[mart] if sums else fact_sums(fact, mart) for mart in MART_KEYS}
    tables[LOADED_FILES] = files.select("file_name").distinct()
    storage.write_table_set(spark, tables, target)


def load_deliveries(spark: SparkSession, target: str, files: DataFrame) -> None:
    """Append the CSV files that a stored warehouse doesn't hold yet, and bring its six marts up to date.

    Of each file the earliest delivery counts. The marts follow from the stored sums and those of the new facts, so
    earlier facts aren't read. Files loaded before change nothing.
    """
    stored_tables = storage.read_tables(spark, target, [*SUMS.values(), LOADED_FILES])
    loaded = stored_tables[LOADED_FILES]
    new = files.select("file_name").distinct().join(loaded, "file_name", "left_anti")
    if new.isEmpty():
        return
    result = append_csv_batches(spark, stored_star(spark, target), loaded.withColumnRenamed("file_name", "source_file"), files)
    sums = {
        mart: stored(merge_sums(stored_tables[name], fact_sums(result.added["fact_sales"], mart), mart), name)
        for mart, name in SUMS.items()
    }
    tables = {t: storage.conform(result.added[t], STAR_TABLE_TYPES[t]) for t in STAR_WRITE_ORDER} | {LOADED_FILES: new}
    modes = dict.fromkeys(tables, "append")
    replaced = _typed_marts(build_marts(result.star, sums)) | {SUMS[mart]: table for mart, table in sums.items()}
    storage.write_table_set(spark, tables | replaced, target, modes | dict.fromkeys(replaced, "overwrite"))


def compare_marts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows and revenue of each mart, and how many rows are new or hold another value than before."""
    compared = []
    for mart, grain in MART_GRAIN.items():
        row = F.struct(*after[mart].columns)
        old = before[mart].select(row.alias("old"))
        same_key = reduce(lambda a, b: a & b, [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in grain])
        both = after[mart].select(row.alias("new")).join(old, same_key, "left")
        compared.append(
            both.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("old").isNull()).alias("new_rows"),
                F.count_if(F.col("old").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed_rows"),
                F.sum(f"new.{MART_REVENUE_COLUMN[mart]}").cast("decimal(20,2)").alias("total_revenue"),
            ).select(F.lit(mart).alias("mart_name"), "*")
        )
    return reduce(DataFrame.unionByName, compared)


def update_marts_from_append(spark: SparkSession, folder: str) -> DataFrame:
    """Store the warehouse of the typed history, load the CSV deliveries into it, and compare its marts with those before."""
    wh, target = warehouse(spark, folder), scratch_folder(spark, "updated-warehouse")
    sums = stored_sums(wh.star["fact_sales"])
    run_warehouse_job(spark, wh.raw, target, star=wh.star, sums=sums)
    prepare_updates(spark, target, wh.raw.select(F.col("source_file").alias("file_name")), sums)
    before = {mart: stored(table, f"{mart}-before") for mart, table in storage.read_tables(spark, target, list(MART_TABLE_TYPES)).items()}
    load_deliveries(spark, target, read_csv_files(spark, folder))
    return compare_marts(before, storage.read_tables(spark, target, list(MART_TABLE_TYPES)))


def _named_members(records: DataFrame) -> DataFrame:
    """The digest of every member of every dimension that cleaned records name, each once."""
    members = [F.struct(F.lit(t).alias("dimension"), *named_digest(dim.record_digest())) for t, dim in DIMENSIONS.items()]
    return records.select(F.inline(F.array(*members))).distinct()


def withdrawn_facts(star: Star, records: DataFrame) -> DataFrame:
    """``sale_id`` of one stored fact for each of some cleaned records.

    Equal facts are interchangeable. They are numbered by blocks of keys, so that a hot group of them spreads over many
    tasks, and as many go as there are equal records.
    """
    types = dict(STAR_TABLE_TYPES["fact_sales"])
    fact_digest = named_digest(digest_pair([F.col(name).cast(types[name]) for name in FACT_ORDER]))
    kept = {"date": "sale_date", "quantity": "sale_quantity", "price": "sale_total_price"}
    resolved = resolve_keys(records, star, keep=list(kept.values())).withColumnsRenamed({old: new for new, old in kept.items()})
    wanted = stored(resolved.select(*fact_digest).groupBy(*DIGEST).agg(F.count(F.lit(1)).alias("wanted")), "withdrawn-facts")
    number = wanted.count()
    block = F.shiftright("sale_id", FACT_BLOCK_BITS).alias("block")
    equal = star["fact_sales"].select("sale_id", block, *fact_digest).join(sized(wanted, Keyed(wanted, number, number * 40)), DIGEST)
    earlier = F.sum("rows").over(Window.partitionBy(*DIGEST).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = equal.groupBy(*DIGEST, "block").agg(F.count(F.lit(1)).alias("rows")).select(*DIGEST, "block", earlier.alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*DIGEST, "block").orderBy("sale_id"))
    numbered = equal.withColumn("place", place).join(blocks, [*DIGEST, "block"])
    return numbered.where(F.coalesce("earlier", F.lit(0)) + F.col("place") <= F.col("wanted")).select("sale_id")


def withdraw(spark: SparkSession, target: str, withdrawn: DataFrame, remaining: DataFrame) -> None:
    """Take records back out of a stored warehouse, given these and all remaining ones as cleaned sale records.

    One fact per withdrawn record goes, and every member that no remaining record names. All other keys stay, and the
    marts follow. Without withdrawn records nothing is written.
    """
    if withdrawn.isEmpty():
        return
    star = stored_star(spark, target)
    named = stored(_named_members(withdrawn), "withdrawn-members")
    number = named.count()
    on = ["dimension", *DIGEST]
    still_named = _named_members(remaining).join(sized(named, Keyed(named, number, number * 70)), on, "left_semi")
    gone = stored(named.join(still_named, on, "left_anti"), "members-without-records")
    left = Star()
    for table, dim in DIMENSIONS.items():
        keys = star.digests(table).join(gone.where(F.col("dimension") == table), DIGEST).select(dim.key)
        left.tables[table] = Keyed(star[table].join(keys, dim.key, "left_anti"), 0, UNKNOWN_SIZE)
    facts = stored(star["fact_sales"].join(withdrawn_facts(star, withdrawn), "sale_id", "left_anti"), "remaining-facts")
    left.tables["fact_sales"] = Keyed(facts, 0, UNKNOWN_SIZE)
    sums = stored_sums(facts)
    tables = {t: storage.conform(left[t], STAR_TABLE_TYPES[t]) for t in STAR_WRITE_ORDER} | _typed_marts(build_marts(left, sums))
    if storage.path_exists(spark, storage.table_location(target, LOADED_FILES)):
        tables |= {SUMS[mart]: table for mart, table in sums.items()}
        files = storage.read_tables(spark, target, [LOADED_FILES])[LOADED_FILES]
        name = F.col("source_file").alias("file_name")
        dropped = withdrawn.select(name).distinct().join(remaining.select(name).distinct(), "file_name", "left_anti")
        tables[LOADED_FILES] = files.join(dropped, "file_name", "left_anti")
    storage.write_table_set(spark, tables, target, "overwrite")


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the warehouse, take out the deliveries that nobody announced or whose row count is wrong, and count its tables."""
    wh, target = warehouse(spark, folder), scratch_folder(spark, "corrected-warehouse")
    before = stored(run_warehouse_job(spark, wh.raw, target, star=wh.star), "row-counts")
    audit = delivery_audit(wh.raw, read_csv_files(spark, folder), read_delivery_log(spark, folder))
    wrong = audit.where(F.col("status").isin("unlogged", "mismatch")).select(
        F.col("file_name").alias("source_file"), F.col("delivered_at").alias("ingested_at")
    )
    wrong = stored(wrong, "withdrawn-deliveries")
    delivery = ["source_file", "ingested_at"]
    withdraw(spark, target, wh.cleaned.join(wrong, delivery, "left_semi"), wh.cleaned.join(wrong, delivery, "left_anti"))
    after = stored_row_counts(spark, target, [*STAR_WRITE_ORDER, *MART_TABLE_TYPES])
    changed = after.join(before.withColumnRenamed("row_count", "rows_before"), "table_name")
    return changed.select("table_name", "row_count", (F.col("rows_before") - F.col("row_count")).alias("withdrawn_rows"))
