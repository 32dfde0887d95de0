"""How each series' prices are spread, kept current with a store.

Every partition of the data has one quantile sketch per series beside it.  A save makes
the sketches of the partitions it brought rows for anew, so replaced prices drop out, and
merging a series' sketches gives the quantiles of its whole history without reading it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.schemas import BUCKET, PERIOD, SeriesKind
from tickvault.sources.parquet_store import DataTable
from tickvault.sources.workspace import path_exists

SKETCH_SIZE = 2000  # ranks are off by about a quarter of a percent at most


class PriceSketches:
    """Sketches under ``path`` of the prices in ``data``."""

    def __init__(self, spark: SparkSession, path: str, kind: SeriesKind, data: DataTable):
        self.spark, self.path, self.kind, self.data = spark, path, kind, data
        self.price = "last_price" if "last_price" in kind.value_columns else "close_price"

    def in_use(self) -> bool:
        return path_exists(self.spark, self.path)

    def start(self) -> None:
        """Sketch all stored prices; from now on saves keep the sketches current."""
        self._write(self._sketched(self.data.read()))

    def refresh(self, pairs: list[tuple[int, date]]) -> None:
        """Sketch the given partitions anew.  One without rows gets a row without a series."""
        if pairs and self.in_use():
            named = self.spark.createDataFrame(pairs, f"{BUCKET} int, {PERIOD} date")
            self._write(named.join(self._sketched(self.data.read_partitions(pairs)), [BUCKET, PERIOD], "left"))

    def _sketched(self, rows: DataFrame) -> DataFrame:
        sketch = F.kll_sketch_agg_double(F.col(self.price).cast("double"), F.lit(SKETCH_SIZE))
        return rows.groupBy(BUCKET, PERIOD, *self.kind.series).agg(sketch.alias("sketch"))

    def _write(self, sketches: DataFrame) -> None:
        writer = sketches.repartition(BUCKET, PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET, PERIOD).parquet(self.path)

    def quantiles(self, **wanted: float) -> DataFrame:
        """Each series with one column for every named share of its prices, such as
        ``median=0.5``; null for a series without any price."""
        merged = (
            self.spark.read.parquet(self.path)
            .where("symbol IS NOT NULL")
            .groupBy(*self.kind.series)
            .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
        )
        some = F.kll_sketch_get_n_double("sketch") > 0
        found = [F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in wanted.items()]
        return merged.select(*self.kind.series, *found)
