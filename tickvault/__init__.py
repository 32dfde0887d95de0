"""tickvault: a Spark-native store for market time series.

Price bars and five-level order-book ticks are upserted by key into
partitioned Parquet, loaded by series and time range, deleted by series, and
summarised per series in an overview table, all with DataFrame and Structured
Streaming operations.
"""

from tickvault.schemas import BARS, TICKS, SeriesKind
from tickvault.sources.layout import Layout
from tickvault.store import MarketStore, SaveResult, SeriesStore

__all__ = ["BARS", "TICKS", "Layout", "MarketStore", "SaveResult", "SeriesKind", "SeriesStore"]
