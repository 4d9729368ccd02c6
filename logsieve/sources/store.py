"""The object store as Spark sees it.

A store is described by a set of Parquet tables: the object listing with its
user metadata, the content of text objects line by line, the rows and footers
of Parquet objects, the loader registry, bulk tagging rules, buckets, stored
read requests and change notifications.  ``open_store`` binds them lazily; no
table is read until a query needs it, and Catalyst prunes the columns each
query does not use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = (
    "store_objects",
    "object_lines",
    "parquet_footers",
    "parquet_rows",
    "loaders",
    "tag_rules",
    "buckets",
    "read_requests",
    "store_notifications",
)


@dataclass(frozen=True)
class StoreOptions:
    """Endpoint and credentials of one read.

    All three values are required.  They are handed to every object access of
    the read as Hadoop filesystem options; the secret never appears in
    ``repr`` or in error messages.
    """

    endpoint: str
    accesskey: str
    secretkey: str

    def __post_init__(self):
        for name in ("endpoint", "accesskey", "secretkey"):
            value = getattr(self, name)
            if value is None or str(value).strip() == "":
                raise ValueError(f"store option '{name}' is required")

    def __repr__(self) -> str:
        return f"StoreOptions(endpoint={self.endpoint!r}, accesskey=***, secretkey=***)"

    def hadoop_options(self) -> dict[str, str]:
        """Reader options that route every file access of a read to this store."""
        return {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.accesskey,
            "fs.s3a.secret.key": self.secretkey,
            "fs.s3a.path.style.access": "true",
            "fs.s3a.impl.disable.cache": "true",
        }


def hadoop_options(options: StoreOptions | None) -> dict[str, str]:
    """Reader options of a read, batch or stream; none without store options."""
    return {} if options is None else options.hadoop_options()


class LogStore:
    """Lazy handle on the tables that describe one object store."""

    def __init__(self, spark: SparkSession, base: str, options: StoreOptions | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.options = options
        self._registry = None

    def registry(self, build):
        """The loader registry built from the loader table, kept for this handle.

        The loader table is fixed and small; reading it once per handle keeps
        every job over the handle on the same registry.
        """
        if self._registry is None:
            self._registry = build(self.loaders)
        return self._registry

    def table(self, name: str) -> DataFrame:
        return self.spark.read.options(**hadoop_options(self.options)).parquet(f"{self.base}/{name}.parquet")

    @cached_property
    def objects(self) -> DataFrame:
        return self.table("store_objects")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("object_lines")

    def lines_of(self, objects: DataFrame) -> DataFrame:
        """Lines that hold at least those of the given objects; a store of files opens no others."""
        return self.lines

    def rows_of(self, objects: DataFrame) -> DataFrame:
        """Parquet records that hold at least those of the given objects."""
        return self.rows

    @cached_property
    def footers(self) -> DataFrame:
        return self.table("parquet_footers")

    @cached_property
    def rows(self) -> DataFrame:
        return self.table("parquet_rows")

    @cached_property
    def loaders(self) -> DataFrame:
        return self.table("loaders")

    @cached_property
    def tag_rules(self) -> DataFrame:
        return self.table("tag_rules")

    @cached_property
    def buckets(self) -> DataFrame:
        return self.table("buckets")

    @cached_property
    def read_requests(self) -> DataFrame:
        return self.table("read_requests")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.table("store_notifications")


def open_store(spark: SparkSession, base: str, options: StoreOptions | None = None) -> LogStore:
    """Bind the store tables found under ``base`` (one Parquet dataset per table)."""
    return LogStore(spark, base, options)
