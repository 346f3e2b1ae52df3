"""A per-session view of one input folder: raw records, the star and the marts, built once.

Most questions about the warehouse need the star. Building it means several shuffles and
checkpoints, so a session keeps the stored tables of each input folder and every later question
reuses them. Marts are cheap aggregates over the stored facts and stay lazy.
"""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import marts as mart_ops
from salesmart.operators.customers import resolve_customers
from salesmart.operators.star import (
    DIMENSION_BUILD_ORDER,
    DIMENSIONS,
    Star,
    build_dimension,
    build_fact,
    run_by_dependency,
)
from salesmart.session import stored
from salesmart.sources.storage import last_change
from salesmart.sources.tables import read_pet_sales, table_path


class Warehouse:
    """Raw records of ``folder`` and everything derived from them, for one session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._dims = Star()
        self._lock = threading.RLock()

    @cached_property
    def raw(self) -> DataFrame:
        return read_pet_sales(self.spark, self.folder)

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_sales(self.raw)

    def dimensions(self, tables: list[str] | None = None) -> Star:
        """The requested dimensions (all by default), building missing ones and their parents."""
        wanted = set(DIMENSION_BUILD_ORDER if tables is None else tables)
        wanted |= {DIMENSIONS[t].parent for t in list(wanted) if DIMENSIONS[t].parent}
        with self._lock:
            missing = [t for t in DIMENSION_BUILD_ORDER if t in wanted and t not in self._dims.tables]
            known = dict(self._dims.tables)
            built = run_by_dependency(
                missing, lambda t, ready: build_dimension(DIMENSIONS[t], self.cleaned, {**known, **ready})
            )
            self._dims.tables.update(built)
        return self._dims

    def dimension(self, table: str) -> DataFrame:
        return self.dimensions([table])[table]

    def _star_with_fact(self, null_safe: bool, match_pet: bool) -> Star:
        dims = self.dimensions()
        star = Star(dict(dims.tables))
        star.tables["fact_sales"] = build_fact(self.cleaned, dims, null_safe=null_safe, match_pet=match_pet)
        return star

    @cached_property
    def star(self) -> Star:
        """Dimensions and facts with plain equality lookups and pets matched."""
        return self._star_with_fact(null_safe=False, match_pet=True)

    @cached_property
    def star_null_safe(self) -> Star:
        return self._star_with_fact(null_safe=True, match_pet=True)

    @cached_property
    def star_pet_fanout(self) -> Star:
        return self._star_with_fact(null_safe=False, match_pet=False)

    @cached_property
    def persons(self) -> DataFrame:
        """(customer_id, person_id) of every customer member."""
        return stored(resolve_customers(self.dimension("dim_customer")), "persons")

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return mart_ops.build_marts(self.star)


_WAREHOUSES: dict[tuple[str, str, tuple[int, int]], Warehouse] = {}
_GUARD = threading.Lock()


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of ``folder`` for this session, created on first use and anew when its records change."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder) if "://" not in folder else folder, last_change(spark, table_path(folder, "pet_sales")))
    with _GUARD:
        if key not in _WAREHOUSES:
            _WAREHOUSES[key] = Warehouse(spark, folder)
        return _WAREHOUSES[key]
