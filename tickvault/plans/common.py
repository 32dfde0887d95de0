"""Shared steps of the jobs: reading an export folder and opening a store
seeded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.schemas import KINDS, SeriesKind
from tickvault.sources.layout import Layout
from tickvault.sources.tables import read_table, table_path
from tickvault.sources.workspace import folder_bytes, new_run_folder
from tickvault.store import MarketStore


class Inputs:
    """Lazy access to the tables of one export folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def feed(self, kind: SeriesKind) -> DataFrame:
        return self[kind.feed_table]

    def periods_for(self, kind: SeriesKind) -> DataFrame | None:
        return self["bar_periods"] if "interval" in kind.series else None


def empty_store(
    spark: SparkSession,
    folder: str,
    kinds: tuple[str, ...] = ("bar", "tick"),
    root: str | None = None,
    zone: str = "UTC",
    layout: Layout | None = None,
) -> MarketStore:
    """A new store without rows, laid out for the data and feed tables of an
    export folder.

    Without ``root`` the store is made in a fresh folder under the session's
    shared checkpoint folder.
    """
    if layout is None:
        names = [KINDS[k].data_table for k in kinds] + [KINDS[k].feed_table for k in kinds]
        layout = Layout.sized_for(sum(folder_bytes(spark, table_path(folder, n)) for n in names))
    return MarketStore.create(spark, root or new_run_folder(spark, "store"), zone=zone, layout=layout)


def seeded_store(
    spark: SparkSession,
    folder: str,
    kinds: tuple[str, ...] = ("bar", "tick"),
    with_overview: bool = True,
    root: str | None = None,
    zone: str = "UTC",
    layout: Layout | None = None,
) -> MarketStore:
    """A new store holding the data (and, optionally, the overview) tables of
    an export folder, imported as they are into an :func:`empty_store`.
    """
    inputs = Inputs(spark, folder)
    store = empty_store(spark, folder, kinds, root, zone, layout)
    for name in kinds:
        kind = KINDS[name]
        overview = inputs[kind.overview_table] if with_overview else None
        store.of(name).import_rows(inputs[kind.data_table], overview)
    return store
