"""Dimensions and the fact table of the sales star schema.

A dimension member is a distinct combination of **all** its attributes: any changed attribute makes
a new member, and there are no validity dates. Members are found by ``distinct`` over the cleaned
records (partial aggregation collapses hot members map-side), numbered densely in natural-key
order, and stored. The fact table has one row per sale record. It finds every dimension key by a 128-bit digest of
all natural-key columns, so that names and descriptions leave a record before its first join.

Customers carry their pet and products their category, so those two parents are built first and
their keys become part of the child's natural key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import Keyed, digest_pair, number_rows, sized
from salesmart.schemas import STAR_TABLE_TYPES


@dataclass(frozen=True)
class Dimension:
    """How one dimension is taken from cleaned sale records.

    ``attributes`` maps each dimension column (in natural-key order, parent key excluded) to the
    expression that produces it from a cleaned record. ``parent`` names the parent table whose key
    ``parent_key`` is part of the natural key, in the place the declared table layout gives it.
    """

    table: str
    key: str
    attributes: dict[str, str]
    parent: str | None = None
    parent_key: str | None = None

    def natural_key(self) -> list[str]:
        """All non-key columns in declared order, the parent key included."""
        return [name for name, _ in STAR_TABLE_TYPES[self.table] if name != self.key]

    def attribute_exprs(self, prefix: str = "") -> list[Column]:
        """The dimension's columns as expressions over a cleaned record, named ``prefix + column``."""
        return [F.expr(source).alias(prefix + name) for name, source in self.attributes.items()]

    def own_digest(self, sources: dict[str, str]) -> list[Column]:
        """Digest of the attributes, taken from the given expressions in their declared types."""
        types = dict(STAR_TABLE_TYPES[self.table])
        return digest_pair([F.expr(source).cast(types[name]) for name, source in sources.items()])

    def record_digest(self, null_safe: bool = True, with_parent: bool = True) -> list[Column]:
        """Digest of the member that a cleaned record names, its parent's attributes included.

        Unless ``null_safe``, it is NULL if any of these values is, so that the record finds no member.
        """
        first, second = self.own_digest(self.attributes)
        compared = self.attribute_exprs()
        if self.parent and with_parent:
            parent = DIMENSIONS[self.parent]
            first, second = digest_pair([first, second, *parent.record_digest()])
            compared += parent.attribute_exprs()
        if not null_safe:
            first = F.when(~reduce(or_, [value.isNull() for value in compared]), first)
        return [first, second]


# Where each dimension column comes from in a cleaned sale record.
PET = Dimension(
    "dim_pet",
    "pet_id",
    {"pet_type": "customer_pet_type", "pet_name": "customer_pet_name", "pet_breed": "customer_pet_breed"},
)
CUSTOMER = Dimension(
    "dim_customer",
    "customer_id",
    {
        "first_name": "customer_first_name",
        "last_name": "customer_last_name",
        "age": "customer_age",
        "email": "customer_email",
        "country": "customer_country",
        "postal_code": "customer_postal_code",
    },
    parent="dim_pet",
    parent_key="pet_id",
)
SELLER = Dimension(
    "dim_seller",
    "seller_id",
    {
        "first_name": "seller_first_name",
        "last_name": "seller_last_name",
        "email": "seller_email",
        "country": "seller_country",
        "postal_code": "seller_postal_code",
    },
)
CATEGORY = Dimension("dim_product_category", "category_id", {"name": "product_category", "pet_category": "pet_category"})
PRODUCT = Dimension(
    "dim_product",
    "product_id",
    {
        "product_name": "product_name",
        "product_weight": "product_weight",
        "product_color": "product_color",
        "product_size": "product_size",
        "product_brand": "product_brand",
        "product_material": "product_material",
        "product_description": "product_description",
        "product_rating": "CAST(product_rating AS DECIMAL(10,2))",
        "product_reviews": "product_reviews",
        "product_release_date": "product_release_date",
        "product_expiry_date": "product_expiry_date",
    },
    parent="dim_product_category",
    parent_key="category_id",
)
STORE = Dimension(
    "dim_store",
    "store_id",
    {
        c: c
        for c in [
            "store_name",
            "store_location",
            "store_city",
            "store_state",
            "store_country",
            "store_phone",
            "store_email",
        ]
    },
)
SUPPLIER = Dimension(
    "dim_supplier",
    "supplier_id",
    {
        c: c
        for c in [
            "supplier_name",
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
        ]
    },
)

DIMENSIONS: dict[str, Dimension] = {d.table: d for d in [PET, CUSTOMER, SELLER, CATEGORY, PRODUCT, STORE, SUPPLIER]}
# Parents before children.
DIMENSION_BUILD_ORDER = ["dim_pet", "dim_product_category", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier"]


def run_by_dependency(tables: list[str], build) -> dict:
    """Call ``build(table, parents)`` for each table as soon as its parent dimension is built.

    ``parents`` maps the parent's table name to its result (empty for dimensions without a parent
    in ``tables``). Independent dimensions are small jobs; submitting them side by side from driver
    threads keeps the cluster busy instead of waiting for each one in turn.
    """
    ordered = [t for t in DIMENSION_BUILD_ORDER if t in tables]
    if not ordered:
        return {}
    futures = {}
    with ThreadPoolExecutor(max_workers=len(ordered)) as pool:

        def task(table: str):
            parent = DIMENSIONS[table].parent
            ready = {parent: futures[parent].result()} if parent in futures else {}
            return build(table, ready)

        for table in ordered:
            futures[table] = pool.submit(task, table)
        return {table: future.result() for table, future in futures.items()}


#: The two halves of a member's digest.
DIGEST = ["digest_1", "digest_2"]


def named_digest(digest: list[Column], names: list[str] | None = None) -> list[Column]:
    return [half.alias(name) for half, name in zip(digest, names or DIGEST, strict=True)]


@dataclass
class Star:
    """The seven stored dimensions and the fact table, each with its measured size."""

    tables: dict[str, Keyed] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table].df

    def size(self, table: str) -> Keyed:
        return self.tables[table]

    def frames(self) -> dict[str, DataFrame]:
        return {name: keyed.df for name, keyed in self.tables.items()}

    def digests(self, table: str, with_parent: bool = True) -> DataFrame:
        """Every member's key and digest: as stored, or computed in one pass over a dimension stored without them.

        Parents add their digests through their keys, so no join carries a member's texts.
        """
        dim, keyed = DIMENSIONS[table], self.tables[table]
        with_parent = with_parent and dim.parent is not None
        if keyed.digests is not None and with_parent == (dim.parent is not None):
            return keyed.digests
        own = named_digest(dim.own_digest({name: f"`{name}`" for name in dim.attributes}))
        if not with_parent:
            return keyed.df.select(dim.key, *own)
        members = keyed.df.select(dim.key, dim.parent_key, *own)
        above = self.digests(dim.parent).withColumnsRenamed({name: f"parent_{name}" for name in DIGEST})
        joined = members.join(above, dim.parent_key)
        return joined.select(dim.key, *named_digest(digest_pair([*map(F.col, DIGEST), *(F.col(f"parent_{name}") for name in DIGEST)])))


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select an entity's columns under their warehouse names: ``mapping`` is new name to expression."""
    return df.select(*[F.expr(source).alias(name) for name, source in mapping.items()])


def find_members(rows: DataFrame, names: list[str], star: Star, table: str, key: str, with_parent: bool = True) -> DataFrame:
    """Replace a digest, in the columns ``names`` of ``rows``, by the ``key`` of its member, NULL if there is none."""
    members = star.digests(table, with_parent).select(F.col(DIMENSIONS[table].key).alias(key), *named_digest(map(F.col, DIGEST), names))
    known = star.size(table)
    # A key and a digest take 24 bytes, a row of them 16 more.
    return rows.join(sized(members, Keyed(members, known.rows, known.rows * 40) if known.measured else None), names, "left").drop(*names)


def member_candidates(
    dim: Dimension, cleaned: DataFrame, parents: dict[str, Keyed], carry: list[str] | None = None
) -> DataFrame:
    """Distinct members of ``dim`` in cleaned records: parent key resolved, columns in key order, then the digest.

    Columns in ``carry`` are kept with their smallest value per member (e.g. a delivery rank).
    """
    carry = carry or []
    above = [f"parent_{name}" for name in DIGEST] if dim.parent else []
    parent_digest = named_digest(DIMENSIONS[dim.parent].record_digest(), above) if dim.parent else []
    grouped = cleaned.select(*dim.attribute_exprs(), *parent_digest, *named_digest(dim.record_digest()), *carry)
    if carry:
        grouped = grouped.groupBy(*[c for c in grouped.columns if c not in carry]).agg(
            *[F.min(c).alias(c) for c in carry]
        )
    else:
        grouped = grouped.distinct()
    if dim.parent:
        grouped = find_members(grouped, above, Star(parents), dim.parent, dim.parent_key)
    return grouped.select(*dim.natural_key(), *DIGEST, *carry)


def with_digests(dim: Dimension, numbered: Keyed) -> Keyed:
    """Split numbered member candidates into the dimension's own columns and the digests stored with them."""
    members = numbered.df.select(dim.key, *dim.natural_key())
    return replace(numbered, df=members, digests=numbered.df.select(dim.key, *DIGEST))


def build_dimension(dim: Dimension, cleaned: DataFrame, parents: dict[str, Keyed]) -> Keyed:
    """Number the distinct members of one dimension 1..N in natural-key order and store them."""
    members = member_candidates(dim, cleaned, parents)
    return with_digests(dim, number_rows(members, dim.natural_key(), dim.key))


def build_dimensions(cleaned: DataFrame, tables: list[str] | None = None) -> Star:
    """Build the requested dimensions (all by default) and the parents they need."""
    wanted = set(DIMENSION_BUILD_ORDER if tables is None else tables)
    for table in list(wanted):
        parent = DIMENSIONS[table].parent
        if parent:
            wanted.add(parent)
    star = Star()
    star.tables.update(run_by_dependency(list(wanted), lambda t, ready: build_dimension(DIMENSIONS[t], cleaned, ready)))
    return star


#: The dimensions that facts refer to.
FACT_DIMENSIONS = ["dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_customer"]
FACT_ORDER = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date", "quantity", "price"]
_ROW_TAG = "__row"


def resolve_keys(
    cleaned: DataFrame,
    star: Star,
    null_safe: bool = False,
    match_pet: bool = True,
    keep: list[str] | None = None,
    tables: list[str] | None = None,
) -> DataFrame:
    """Resolve the keys of each cleaned record in some dimensions, by default the five that facts refer to.

    Only the columns in ``keep`` and a digest per dimension enter the joins. Dimensions must hold the members of these
    records. Small ones are broadcast after a size check. The result has one row per record, or several when
    ``match_pet=False`` lets a buyer with several pets match several customers.
    """
    tables = FACT_DIMENSIONS if tables is None else tables
    names = {table: [f"{table}_{name}" for name in DIGEST] for table in tables}
    alone = {table: table == "dim_customer" and not match_pet for table in tables}
    digests = [
        half for t in tables for half in named_digest(DIMENSIONS[t].record_digest(null_safe, with_parent=not alone[t]), names[t])
    ]
    rows = cleaned.select(*(keep or []), *digests)
    for table in tables:
        rows = find_members(rows, names[table], star, table, DIMENSIONS[table].key, with_parent=not alone[table])
    return rows


def build_fact(cleaned: DataFrame, star: Star, null_safe: bool = False, match_pet: bool = True) -> Keyed:
    """One fact per cleaned record: five foreign keys, sale date, quantity and exported price.

    ``sale_id`` numbers facts 1..N in ascending order of all eight columns. Identical facts are
    interchangeable, so a per-record tag breaks their ties; it also lets range partitioning split
    a large group of identical records across tasks.
    """
    tagged = cleaned.withColumn(_ROW_TAG, F.monotonically_increasing_id())
    resolved = resolve_keys(
        tagged,
        star,
        null_safe=null_safe,
        match_pet=match_pet,
        keep=[_ROW_TAG, "sale_date", "sale_quantity", "sale_total_price"],
    )
    facts = resolved.select(
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "supplier_id",
        F.col("sale_date").alias("date"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("price"),
        _ROW_TAG,
    )
    keyed = number_rows(facts, FACT_ORDER + [_ROW_TAG], "sale_id")
    keyed.df = keyed.df.select("sale_id", *FACT_ORDER)
    return keyed


def build_star(cleaned: DataFrame, null_safe: bool = False, match_pet: bool = True) -> Star:
    """All seven dimensions and the fact table over cleaned sale records."""
    star = build_dimensions(cleaned)
    star.tables["fact_sales"] = build_fact(cleaned, star, null_safe=null_safe, match_pet=match_pet)
    return star
