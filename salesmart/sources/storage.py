"""Storing the star and the marts as typed Parquet tables.

Each table is a Parquet folder ``<target>/<table>``. Writes go to a staging folder first, made fresh
for the run, and their files are moved into place only when every table of the set has been written. If a move
fails, those made before are undone, so the target keeps what it held. All moves are written down before the first one:
if the job dies between two of them, whoever next reads or writes the tables with this module finishes them, and finds
the new tables whole. One job at a time may write to a target. The default mode refuses to touch existing tables; ``append`` adds files to them; ``overwrite`` moves the old tables to a folder
``_replaced-<id>`` under the target, which is never deleted here.

Marts are stored range-partitioned and sorted by their grain, so Parquet min/max statistics let a
reader skip files by key range. The fact table can be stored partitioned by sale year.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import order_columns
from salesmart.schemas import MART_GRAIN, MART_TABLE_TYPES, STAR_TABLE_TYPES, struct_of

#: Begins the name of a file that lists the moves of tables being published.
MOVES = "_publishing-"

WRITE_MODES = ("errorifexists", "overwrite", "append")


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for existence checks and renames."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _filesystem(spark, source)
    _, dst = _filesystem(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a table's folder; Spark gives each a name of its own."""
    fs, p = _filesystem(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [name for name in names if name[0] not in "._"]


def last_change(spark: SparkSession, path: str) -> tuple[int, int]:
    """Newest modification time and total size of a table's files, on any file system; zeros if it is missing."""
    fs, p = _filesystem(spark, path)
    files = [(status.getModificationTime(), status.getLen()) for status in fs.listStatus(p)] if fs.exists(p) else []
    return max((time for time, _ in files), default=0), sum(size for _, size in files)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, p = _filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The table's declared columns, in order, cast to their declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def table_location(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def write_table_set(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    mode: str | dict[str, str] = "errorifexists",
    order: list[str] | None = None,
) -> dict[str, str]:
    """Write several tables as one unit, in ``order`` (parents first), and return their locations.

    ``mode`` is one for all, or one for each table.

    The tables are written concurrently to a fresh staging folder under ``target``, each once. Only when
    all of them are written are they published, in ``order``, by moving files. Any failure, before or while
    publishing, leaves the target's tables as they were.
    """
    order = order or list(tables)
    modes = mode if isinstance(mode, dict) else dict.fromkeys(order, mode)
    if not set(modes.values()) <= set(WRITE_MODES):
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    finish_moves(spark, target)
    locations = {t: table_location(target, t) for t in order}
    existing = [t for t in order if modes[t] == "errorifexists" and path_exists(spark, locations[t])]
    if existing:
        raise FileExistsError(f"tables already exist under {target}: {', '.join(existing)}")
    run = uuid.uuid4().hex[:12]
    staging, moves = table_location(target, f"_staging-{run}"), table_location(target, f"{MOVES}{run}.json")
    try:
        # Staged tables are invisible to readers, so they are written side by side; publishing
        # below follows ``order``, so a reader never sees a child table before its parent.
        with ThreadPoolExecutor(max_workers=max(1, min(len(order), 8))) as pool:
            list(pool.map(lambda t: tables[t].write.mode("errorifexists").parquet(table_location(staging, t)), order))
        _publish(spark, _planned_moves(spark, staging, locations, modes), moves)
    finally:
        if not path_exists(spark, moves):  # else the staged tables are still needed to finish the moves
            _remove_own(spark, staging)
    return locations


def _planned_moves(spark: SparkSession, staging: str, locations: dict[str, str], modes: dict[str, str]) -> list[list[str]]:
    """Sources and destinations, in order, that bring staged tables into place and old ones out of it."""
    moves = []
    for table, location in locations.items():
        staged = table_location(staging, table)
        if not path_exists(spark, location):
            moves.append([staged, location])
        elif modes[table] == "append":
            moves += [[f"{staged}/{name}", f"{location}/{name}"] for name in _data_files(spark, staged)]
        else:
            moves += [[location, staging.replace("_staging-", "_replaced-") + f"/{table}"], [staged, location]]
    return moves


def _publish(spark: SparkSession, moves: list[list[str]], listed: str) -> None:
    """Make all moves, or undo them if one fails. The file ``listed`` names them while they are under way."""
    fs, path = _filesystem(spark, listed + ".new")
    out = fs.create(path)
    out.write(bytearray(json.dumps(moves).encode()))
    out.close()
    fs.rename(path, _filesystem(spark, listed)[1])  # the list is there whole or not at all
    done = []
    try:
        for source, destination in moves:
            _rename(spark, source, destination)
            done.append((source, destination))
    except BaseException:
        for source, destination in reversed(done):
            _rename(spark, destination, source)
        _remove_own(spark, listed)
        raise
    _remove_own(spark, listed)


def finish_moves(spark: SparkSession, target: str) -> None:
    """Finish publishing tables under ``target`` where a job died while it moved them.

    A move is done if its destination exists. The list is kept under another name, since this run didn't make it.
    """
    fs, folder = _filesystem(spark, target)
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
    for name in names:
        if name.startswith(MOVES) and name.endswith(".json"):
            listed = table_location(target, name)
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(_filesystem(spark, listed)[1]), "UTF-8")
            for source, destination in json.loads(text):
                if not path_exists(spark, destination):
                    _rename(spark, source, destination)
            _rename(spark, listed, table_location(target, name.replace(MOVES, "_published-")))


def write_star_tables(
    spark: SparkSession, star_tables: dict[str, DataFrame], target: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write the seven dimensions and the fact table, typed, parents before children."""
    typed = {t: conform(star_tables[t], STAR_TABLE_TYPES[t]) for t in STAR_TABLE_TYPES}
    return write_table_set(spark, typed, target, mode, order=list(STAR_TABLE_TYPES))


def read_tables(spark: SparkSession, target: str, tables: list[str]) -> dict[str, DataFrame]:
    """Stored tables, whole even if a job died while publishing them."""
    finish_moves(spark, target)
    return {t: spark.read.parquet(table_location(target, t)) for t in tables}


def sorted_by_grain(mart: DataFrame, grain: list[str]) -> DataFrame:
    """Range-partition and sort a mart by its grain (NULL keys first) so files cover key ranges."""
    ordering = order_columns(grain)
    return mart.repartitionByRange(*ordering).sortWithinPartitions(*ordering)


def write_mart_tables(spark: SparkSession, marts: dict[str, DataFrame], target: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the marts typed, columns bound by name, each sorted by its grain.

    Marts are rebuilt whole from the star, so the default replaces earlier mart output.
    """
    typed = {m: sorted_by_grain(conform(df, MART_TABLE_TYPES[m]), MART_GRAIN[m]) for m, df in marts.items()}
    return write_table_set(spark, typed, target, mode, order=list(marts))


def write_partitioned_by_year(fact: DataFrame, path: str, date_column: str = "date") -> None:
    """Store facts partitioned by sale year; NULL dates go to their own partition.

    The rebalance hint lets adaptive execution split a year that holds a large share of the rows
    over several writers, and merge small years, instead of one task per year.
    """
    dated = fact.withColumn("year", F.year(date_column))
    dated.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(path)


def _lexicographic_le(previous: list[str], current: list[str]) -> F.Column:
    """previous <= current in ascending order with NULLs first, compared column by column."""
    result = F.lit(True)
    for p, c in reversed(list(zip(previous, current))):
        p_col, c_col = F.col(p), F.col(c)
        less = (p_col.isNull() & c_col.isNotNull()) | (p_col.isNotNull() & c_col.isNotNull() & (p_col < c_col))
        equal = p_col.eqNullSafe(c_col)
        result = less | (equal & result)
    return result


def stored_in_order(spark: SparkSession, path: str, grain: list[str]) -> bool:
    """True when reading the stored files in name order, rows in file order, gives non-decreasing grain.

    Checked without collecting rows: within each file every row is compared with the row before it,
    and across files each file's first row with the previous file's last row.
    """
    rows = spark.read.parquet(path).select(
        *grain, F.input_file_name().alias("__file"), F.monotonically_increasing_id().alias("__pos")
    )
    in_file = Window.partitionBy("__file").orderBy("__pos")
    previous = [f"__prev_{c}" for c in grain]
    with_prev = rows.select(
        "*",
        *[F.lag(c).over(in_file).alias(p) for c, p in zip(grain, previous)],
        F.row_number().over(in_file).alias("__n"),
        F.count(F.lit(1)).over(Window.partitionBy("__file")).alias("__rows"),
    )
    within_bad = with_prev.where((F.col("__n") > 1) & ~_lexicographic_le(previous, grain)).limit(1).count()
    if within_bad:
        return False
    # One first and one last row per file: bounded by the number of files.
    ends = with_prev.where((F.col("__n") == 1) | (F.col("__n") == F.col("__rows")))
    firsts = ends.where(F.col("__n") == 1).select("__file", *[F.col(c).alias(f"__first_{c}") for c in grain])
    lasts = ends.where(F.col("__n") == F.col("__rows")).select("__file", *[F.col(c).alias(f"__last_{c}") for c in grain])
    per_file = firsts.join(lasts, "__file")
    across = Window.orderBy("__file")
    chained = per_file.select(
        "*", *[F.lag(f"__last_{c}").over(across).alias(f"__before_{c}") for c in grain], F.row_number().over(across).alias("__k")
    )
    across_bad = chained.where(
        (F.col("__k") > 1) & ~_lexicographic_le([f"__before_{c}" for c in grain], [f"__first_{c}" for c in grain])
    ).limit(1).count()
    return across_bad == 0


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Register the eight star and six mart tables, typed, in ``database`` if they are missing.

    Each table is a Parquet table stored under ``location/<table>``; existing tables are left as
    they are. Returns the names of the tables created.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{table_location(location, '_database')}'")
    created = []
    for table, columns in {**STAR_TABLE_TYPES, **MART_TABLE_TYPES}.items():
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            continue
        spark.catalog.createTable(
            name, path=table_location(location, table), source="parquet", schema=struct_of(columns)
        )
        created.append(table)
    return created
