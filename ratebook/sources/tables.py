"""Scan of the raw extracts (one Parquet dataset per table) with declared types."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.sources.schemas import REDELIVERED, SCHEMAS

# A contract may fan out to hundreds of rates, which one task holds at a time.
CONTRACTS_PER_TASK = 20_000


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def stream_path(location: str, name: str) -> str:
    """Path pattern of an extract for a file stream.

    The file source needs a directory or a glob; a one-character class on
    the last letter matches the dataset whether it is one file or a folder.
    """
    path = table_path(location, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; a type mismatch fails the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class Sources:
    """Lazily scanned raw extracts of one load.

    Attribute access returns the table as delivered; ``once(name)`` returns it
    with re-delivered copies removed.  Nothing is read until a job runs, so the
    filters and projections of each job reach the Parquet scan.
    """

    def __init__(
        self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.location = location
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """The same extracts with ``name`` replaced by ``df`` (e.g. a stream or a subset)."""
        return Sources(self.spark, self.location, {**self._tables, name: df})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.location, name)
        return self._tables[name]

    def once(self, name: str, where: Column | None = None, together: str | None = None) -> DataFrame:
        """The table with re-delivered rows reduced to one copy.

        Copies are equal in every column, so ``where`` is applied first and
        reaches the scan.  ``together`` names the column of the join that
        follows: rows are dealt out by it once, for this step and for the join.
        """
        df = self.table(name)
        if where is not None:
            df = df.filter(where)
        key = REDELIVERED.get(name)
        if key is None:
            return df
        return df.dropDuplicates([key]) if together is None else df.repartition(together).distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def contract_partitions(self) -> int:
        """How many partitions contracts are priced in: the shuffle setting, or more if
        these would hold over CONTRACTS_PER_TASK contracts each.

        Contracts are counted from the file footers.
        """
        least = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(least, -(-self._contract_count // CONTRACTS_PER_TASK))

    @cached_property
    def _contract_count(self) -> int:
        return self.table("rate_contracts").count()

    @cached_property
    def crowded_providers(self) -> tuple[int, ...]:
        """Providers with more contracts than one task should price.

        There is at most one for every CONTRACTS_PER_TASK contracts, so the list is short.
        """
        if self._contract_count <= CONTRACTS_PER_TASK:
            return ()
        held = self.table("rate_contracts").filter("provider_id is not null").groupBy("provider_id").count()
        return tuple(sorted(r.provider_id for r in held.filter(F.col("count") > CONTRACTS_PER_TASK).collect()))

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Scan the contract, provider and claim extracts found under ``location``."""
    return Sources(spark, location)
