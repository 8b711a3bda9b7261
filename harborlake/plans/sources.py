"""Lazily derived layers over a folder of raw feed tables.

``FeedLayers(spark, folder)`` reads the three raw feed tables of ``folder`` and
exposes their typed, routed and clean rows as DataFrames.  Nothing is computed
until an action runs, so each query only scans the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from harborlake import schemas as S
from harborlake.operators import silver
from harborlake.sources.tables import read_table

LINEAGE_COLUMNS = ("file_name", "landed_at")


@dataclass
class FeedLayers:
    spark: SparkSession
    folder: str
    now: str

    def raw(self, feed: S.Feed) -> DataFrame:
        return read_table(self.spark, self.folder, feed.raw_table)

    def typed(self, feed: S.Feed, lineage: bool = False) -> DataFrame:
        keep = LINEAGE_COLUMNS if lineage else ()
        return silver.TYPERS[feed.name](self.raw(feed), keep)

    def routed(self, feed: S.Feed, lineage: bool = False) -> DataFrame:
        keep = LINEAGE_COLUMNS if lineage else ()
        return silver.SPLITTERS[feed.name](self.typed(feed, lineage), self.now, keep)

    def clean(self, feed: S.Feed, lineage: bool = False) -> DataFrame:
        return silver.clean_rows(self.routed(feed, lineage))

    # Short names for the three feeds.
    def clean_movements(self, lineage: bool = False) -> DataFrame:
        return self.clean(S.MOVEMENTS, lineage)

    def clean_shipments(self, lineage: bool = False) -> DataFrame:
        return self.clean(S.SHIPMENTS, lineage)

    def clean_customs(self, lineage: bool = False) -> DataFrame:
        return self.clean(S.CUSTOMS, lineage)
