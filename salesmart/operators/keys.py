"""Surrogate keys: dense numbering at cluster scale and natural-key lookups.

Dense numbering
---------------
A key 1..N in the ascending order of some columns is a global ``row_number``. Written as a window
without a partition, Spark moves every row into one task. Instead, rows are range-partitioned on the
ordering columns and sorted inside each partition, then stored as Parquet together with each row's partition
and position. Once the data is stored, a row's key is the number of rows in all earlier partitions plus its position
inside its own partition. Only one small row per partition (its count) reaches the driver.

The range bounds are sampled, so the counts and the positions must both be read from the same
stored data. The files lie in the shared checkpoint folder, so they survive lost executors, and being stored by
column, they let marts and reports read only the columns they use.

Lookups
-------
A lookup resolves a dimension key by comparing every natural-key column, or, once the members are
proven free of hash collisions, a 64-bit hash of them. Facts and appended members compare 128-bit digests
instead, which stay free of collisions at any number of members and are stored with them. A dimension is
broadcast only when its measured size (known exactly from the numbering step) is under the session's broadcast
threshold; larger ones use a shuffle join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import scratch_folder

_PARTITION = "__partition"
_POSITION = "__position"
_TEXT_BYTES = "__text_bytes"

# Fixed per-row overhead used when sizing a table for broadcast: row header plus fixed-width fields.
_ROW_OVERHEAD_BYTES = 16
_DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Size of a table read back from storage whose bytes were not measured: never broadcast by hint.
UNKNOWN_SIZE = 1 << 62


@dataclass
class Keyed:
    """A stored, numbered table with its exact row count and an upper bound of its size in bytes."""

    df: DataFrame
    rows: int
    size_bytes: int
    # Whether the natural-key hash of the members is collision-free, per lookup kind, once checked.
    hash_unique: dict = field(default_factory=dict)
    # The members' keys with the digests of their natural keys, where these are stored.
    digests: DataFrame | None = None

    @property
    def measured(self) -> bool:
        return self.size_bytes < UNKNOWN_SIZE


def order_columns(columns: list[str]) -> list[Column]:
    """Ascending order with NULLs first; strings compare by code point (Spark's binary order)."""
    return [F.col(c).asc_nulls_first() for c in columns]


def _fixed_width(data_type: T.DataType) -> int:
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return 0
    if isinstance(data_type, T.DecimalType):
        return 16
    return 8


def number_rows(df: DataFrame, order_by: list[str], key: str, start: int = 0) -> Keyed:
    """Add ``key`` = start + 1 + the row's position in ascending order of ``order_by`` (NULLs first).

    Rows must be unique over ``order_by`` for the keys to be reproducible; ties get distinct,
    arbitrary consecutive keys. The result is stored and its size measured.
    """
    spark = df.sparkSession
    ordering = order_columns(order_by)
    partition = F.spark_partition_id()
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    placed = df.repartitionByRange(*ordering).sortWithinPartitions(*ordering).select(
        "*",
        partition.alias(_PARTITION),
        (F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)).alias(_POSITION),
        sum(texts, F.lit(0)).cast("long").alias(_TEXT_BYTES),  # stored, so that measuring reads no texts
    )
    path = scratch_folder(spark, key)
    placed.write.parquet(path)
    positioned = spark.read.schema(placed.schema).parquet(path)
    fixed_width = _ROW_OVERHEAD_BYTES + sum(_fixed_width(f.dataType) for f in df.schema.fields) + 8
    per_partition = positioned.groupBy(_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_TEXT_BYTES).alias("text_bytes"),
    )
    # One row per partition: bounded by the partition count, not by the data.
    counts = sorted((r[_PARTITION], r["rows"], r["text_bytes"]) for r in per_partition.collect())
    before, running, text_total = {}, start, 0
    for partition_id, rows, text in counts:
        before[partition_id] = running
        running += rows
        text_total += text
    total_rows = running - start

    # One number per partition, as a constant: readers that don't use the key then don't read its parts.
    listed = ",".join(str(before.get(k, 0)) for k in range(max(before, default=0) + 1))
    offset = F.get(F.split(F.lit(listed), ",").cast("array<bigint>"), F.col(_PARTITION))
    numbered = positioned.select(*df.columns, (offset + F.col(_POSITION) + F.lit(1)).cast("long").alias(key))
    return Keyed(numbered, total_rows, total_rows * fixed_width + text_total)


def running_sum(numbered: DataFrame, place: str, value: str, name: str, block_bits: int = 17) -> DataFrame:
    """Add the sum of ``value`` over each row and all with a smaller ``place``, a dense number.

    Rows are summed within blocks of places, and blocks among themselves, so no task sees them all.
    """
    blocked = numbered.withColumn("__block", F.shiftright(place, block_bits))
    totals = blocked.groupBy("__block").agg(F.sum(value).alias("__total"))
    earlier = F.sum("__total").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("__block", F.coalesce(earlier, F.lit(0)).alias("__earlier"))
    in_block = F.sum(value).over(Window.partitionBy("__block").orderBy(place))
    summed = blocked.withColumn(name, in_block).join(totals, "__block")
    return summed.withColumn(name, F.col(name) + F.col("__earlier")).drop("__block", "__earlier")


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 or less disables broadcasting)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_BROADCAST_BYTES))
    text = str(value).strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def sized(df: DataFrame, side: Keyed | None) -> DataFrame:
    """Hint a broadcast for ``df`` when the measured size of ``side`` fits the session threshold."""
    if side is None:
        return df
    limit = broadcast_limit(df.sparkSession)
    if 0 < limit and side.size_bytes <= limit:
        return F.broadcast(df)
    return df


def natural_hash(columns: list[Column], null_safe: bool) -> Column:
    """A 64-bit hash of a composite natural key.

    For null-safe matching NULL flags are hashed too, so ('a', NULL) and (NULL, 'a') differ. For
    plain equality the hash is NULL when any column is NULL, because such a key matches nothing.
    """
    if null_safe:
        return F.xxhash64(*columns, *[c.isNull() for c in columns])
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in columns])
    return F.when(~any_null, F.xxhash64(*columns))


def _hash_is_unique(dim: DataFrame, columns: list[str], null_safe: bool) -> bool:
    """True when distinct members of ``dim`` never share a natural-key hash (one small aggregate)."""
    hashed = dim.select(natural_hash([F.col(c) for c in columns], null_safe).alias("__h")).where(F.col("__h").isNotNull())
    stats = hashed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("__h").alias("d")).first()
    return stats["n"] == stats["d"]


def digest_pair(columns: list[Column]) -> list[Column]:
    """Two independent 64-bit hashes of some values, together a 128-bit digest. NULL differs from every value."""
    values = [*columns, *[c.isNull() for c in columns]]
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: list[tuple[str, str]],
    key: str,
    null_safe: bool = False,
    dim_size: Keyed | None = None,
    key_alias: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Left-join ``dim`` to find ``key`` for each row of ``df`` by a composite natural key.

    ``on`` pairs a column of ``df`` with a column of ``dim``. With plain equality a NULL on either
    side never matches, so such rows get a NULL key; ``null_safe`` makes NULL equal to NULL. Every
    row of ``df`` is kept; it repeats only if the natural key is not unique in ``dim``.

    With ``hashed`` (and a measured ``dim_size``), the join runs on a 64-bit hash of the natural
    key once the dimension's members are proven to have no colliding hashes, so the shuffle carries
    8 bytes per row instead of every natural-key column. If any hashes collide, the exact join on
    all columns is used instead. The hashed join is exact when every non-NULL key of ``df`` is a
    member of ``dim``, as when facts are resolved against dimensions built from the same records;
    use it only then.
    """
    out_key = key_alias or key
    right_columns = [d for _, d in on]
    if hashed and dim_size is not None and dim_size.measured and len(on) > 1:
        kind = (null_safe, tuple(right_columns))
        if kind not in dim_size.hash_unique:
            dim_size.hash_unique[kind] = _hash_is_unique(dim, right_columns, null_safe)
        if dim_size.hash_unique[kind]:
            types = dict(dim.dtypes)
            right = dim.select(
                F.col(key).alias(out_key), natural_hash([F.col(c) for c in right_columns], null_safe).alias("__lk_hash")
            ).where(F.col("__lk_hash").isNotNull())
            mapping_size = Keyed(right, dim_size.rows, dim_size.rows * (_ROW_OVERHEAD_BYTES + 16))
            right = sized(right, mapping_size)
            left_hash = natural_hash([df[left].cast(types[r]) for left, r in on], null_safe)
            left = df.withColumn("__lk_hash", left_hash)
            return left.join(right, "__lk_hash", "left").drop("__lk_hash")
    aliases = [f"__lk{i}" for i in range(len(on))]
    right = dim.select(F.col(key).alias(out_key), *[F.col(d).alias(a) for (_, d), a in zip(on, aliases)])
    right = sized(right, dim_size)
    conditions = [
        df[left].eqNullSafe(right[a]) if null_safe else df[left] == right[a] for (left, _), a in zip(on, aliases)
    ]
    return df.join(right, conditions, "left").drop(*aliases)


def attach(
    df: DataFrame, dim: DataFrame, key: str, columns: list[str] | dict[str, str], dim_size: Keyed | None = None
) -> DataFrame:
    """Left-join dimension attributes to ``df`` by surrogate key; rows without a match get NULLs.

    ``columns`` lists dimension columns to attach, or maps them to new names.
    """
    mapping = columns if isinstance(columns, dict) else {c: c for c in columns}
    right = dim.select(F.col(key).alias("__attach_key"), *[F.col(s).alias(t) for s, t in mapping.items()])
    right = sized(right, dim_size)
    return df.join(right, df[key] == right["__attach_key"], "left").drop("__attach_key")


def assign_keys(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Give each row the dense rank (1..N) of its ``columns`` tuple among all distinct tuples.

    Equal tuples (NULLs equal) share a key; the order is ascending, NULLs first, so the keys do not
    depend on input order or partitioning. Distinct tuples are numbered once and joined back.
    """
    members = number_rows(df.select(*columns).distinct(), columns, key)
    return lookup_key(df, members.df, [(c, c) for c in columns], key, null_safe=True, dim_size=members, hashed=True)
