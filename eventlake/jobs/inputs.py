"""Access to the input tables of a data folder, and seeding of a writable store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans import table as tbl
from eventlake.session import fresh_folder, use_utc
from eventlake.sources import tables as src


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def pages(self) -> DataFrame:
        return src.read_pages(self.spark, self.path("feed_pages"))

    def requests(self) -> DataFrame:
        return src.read_requests(self.spark, self.path("feed_requests"))

    def cursors(self) -> DataFrame:
        return src.read_cursors(self.spark, self.path("feed_cursors"))

    def table(self) -> DataFrame:
        return src.read_table(self.spark, self.path("org_events"))

    def archive(self) -> DataFrame:
        return src.read_archive(self.spark, self.path("event_archive"))

    def labels(self) -> DataFrame:
        return src.read_labels(self.spark, self.path("actor_labels"))

    def seeded_store(self, name: str, with_table: bool = True, with_cursors: bool = True) -> tbl.EventStore:
        """A fresh store holding a copy of the stored table and cursor log."""
        store = tbl.EventStore(fresh_folder(self.spark, name))
        if with_table:
            tbl.create(self.spark, store, self.table())
        if with_cursors:
            tbl.append_cursors(self.spark, store, self.cursors())
        return store
