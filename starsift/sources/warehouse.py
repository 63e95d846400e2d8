"""The warehouse: the star schema and its auxiliary tables, stored in one directory."""

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starsift.schemas import STAR_TABLES
from starsift.sources.saved_table import VersionedTable
from starsift.sources.tables import StarSchema, table_path


class Warehouse:
    """Opens each table lazily, creating it if it doesn't exist.

    A new warehouse is either empty or initialized from the plain Parquet star schema in
    ``start_from``, whose files are never copied or modified.
    """

    def __init__(self, spark: SparkSession, folder: str, start_from: str | None = None):
        self.spark = spark
        self.folder = folder
        self._start_from = start_from

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped path raises instead of appearing empty."""
        warehouse = cls(spark, folder)
        warehouse.facts = VersionedTable(spark, f"{folder}/fact_resenas")
        return warehouse

    @cached_property
    def facts(self) -> VersionedTable:
        """The fact table, with one row per review."""
        return self._star_table("fact_resenas")

    @cached_property
    def products(self) -> VersionedTable:
        """The product dimension, with one row per product."""
        return self._star_table("dim_productos")

    @cached_property
    def users(self) -> VersionedTable:
        """The user dimension, with one row per user."""
        return self._star_table("dim_usuarios")

    @cached_property
    def days(self) -> VersionedTable:
        """The date dimension, with one row per publication date."""
        return self._star_table("dim_tiempo")

    def reopen(self) -> "Warehouse":
        """Return a new instance that sees other jobs' commits since the tables were opened."""
        return Warehouse(self.spark, self.folder, self._start_from)

    def star_tables(self) -> dict[str, VersionedTable]:
        """Return the four star schema tables, keyed by name."""
        return dict(
            zip(STAR_TABLES, (self.facts, self.products, self.users, self.days))
        )

    def star(self) -> StarSchema:
        """Read the star schema. Facts are opened first, so a concurrent load can't orphan them."""
        return StarSchema(*(table.read() for table in self.star_tables().values()))

    def side_table(self, name: str, schema: StructType | None = None) -> VersionedTable:
        """Open or create an auxiliary table, such as a quarantine table or dashboard metrics."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def _star_table(self, name: str) -> VersionedTable:
        start_from = table_path(self._start_from, name) if self._start_from else None
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", STAR_TABLES[name], start_from
        )
