"""Table definitions of the store.

Bars and ticks differ only in their columns and key, so every operator is
written once against a :class:`SeriesKind`, a small description of one kind of
stored series: its columns, key, required columns and defaults, and the time
grain of its partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
NTZ = TimestampNTZType()
INSTANT = TimestampType()
BOOL = BooleanType()

# Columns that record which feed message last wrote a stored row.  They are
# kept in the data files so that a stale message arriving late can never
# replace a newer one, and so that replaying a micro-batch is a no-op.  They
# are null for rows that were imported or saved without a feed position.
VERSION_COLUMNS = ("write_batch", "write_seq")

# Whether a stored row was saved by hand after, or instead of, its feed message.
BY_HAND = "by_hand"

# Partition columns of the stored data tables.
BUCKET = "bucket"
PERIOD = "period"


@dataclass(frozen=True)
class SeriesKind:
    """One kind of stored series (bars or ticks)."""

    name: str
    data_table: str
    overview_table: str
    feed_table: str
    series: tuple[str, ...]
    columns: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    grain: str = "month"

    @property
    def key(self) -> tuple[str, ...]:
        return self.series + ("datetime",)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])

    @property
    def stored_schema(self) -> StructType:
        """Schema of the data files: the columns plus what last wrote the row."""
        return StructType(
            list(self.schema.fields)
            + [StructField(c, LONG, True) for c in VERSION_COLUMNS]
            + [StructField(BY_HAND, BOOL, True)]
        )

    @property
    def partitioned_schema(self) -> StructType:
        """Schema of the data table as read back, partition columns included."""
        from pyspark.sql.types import DateType, IntegerType

        return StructType(
            list(self.stored_schema.fields)
            + [StructField(BUCKET, IntegerType(), True), StructField(PERIOD, DateType(), True)]
        )

    @property
    def feed_schema(self) -> StructType:
        """Schema of a raw feed: message position, arrival time, then the
        columns with ``datetime`` as an instant."""
        fields = [
            StructField("batch_id", LONG, True),
            StructField("seq", LONG, True),
            StructField("received_at", INSTANT, True),
        ]
        for c, t in self.columns:
            fields.append(StructField(c, INSTANT if c == "datetime" else t, True))
        return StructType(fields)

    @property
    def overview_schema(self) -> StructType:
        return StructType(
            [StructField(c, STRING, True) for c in self.series]
            + [
                StructField("count", LONG, True),
                StructField("start_dt", NTZ, True),
                StructField("end_dt", NTZ, True),
            ]
        )


_BAR_DOUBLES = (
    "volume",
    "turnover",
    "open_interest",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
)

BARS = SeriesKind(
    name="bar",
    data_table="bar_data",
    overview_table="bar_overview",
    feed_table="bar_feed",
    series=("symbol", "exchange", "interval"),
    columns=(
        ("symbol", STRING),
        ("exchange", STRING),
        ("datetime", NTZ),
        ("interval", STRING),
    )
    + tuple((c, DOUBLE) for c in _BAR_DOUBLES),
    required=("symbol", "exchange", "datetime", "interval") + _BAR_DOUBLES,
    defaults={c: 0.0 for c in _BAR_DOUBLES},
    grain="month",
)

_TICK_REQUIRED_DOUBLES = (
    "volume",
    "turnover",
    "open_interest",
    "last_price",
    "last_volume",
    "limit_up",
    "limit_down",
    "open_price",
    "high_price",
    "low_price",
    "pre_close",
)


def _book(side: str) -> tuple[str, ...]:
    return tuple(f"{side}_{i}" for i in range(1, 6))


_BOOK = _book("bid_price") + _book("ask_price") + _book("bid_volume") + _book("ask_volume")

TICKS = SeriesKind(
    name="tick",
    data_table="tick_data",
    overview_table="tick_overview",
    feed_table="tick_feed",
    series=("symbol", "exchange"),
    columns=(
        ("symbol", STRING),
        ("exchange", STRING),
        ("datetime", NTZ),
        ("name", STRING),
    )
    + tuple((c, DOUBLE) for c in _TICK_REQUIRED_DOUBLES + _BOOK)
    + (("localtime", NTZ),),
    required=("symbol", "exchange", "datetime", "name")
    + _TICK_REQUIRED_DOUBLES
    + ("bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1"),
    defaults={
        "name": "",
        **{c: 0.0 for c in _TICK_REQUIRED_DOUBLES},
        **{f"{s}_1": 0.0 for s in ("bid_price", "ask_price", "bid_volume", "ask_volume")},
    },
    grain="day",
)

KINDS = {"bar": BARS, "tick": TICKS}

VENUES_SCHEMA = StructType(
    [
        StructField("exchange", STRING, True),
        StructField("venue_name", STRING, True),
        StructField("zone", STRING, True),
    ]
)

BAR_PERIODS_SCHEMA = StructType(
    [
        StructField("interval", STRING, True),
        StructField("seconds", LONG, True),
        StructField("label", STRING, True),
    ]
)

RANGE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LONG, True),
        StructField("kind", STRING, True),
        StructField("symbol", STRING, True),
        StructField("exchange", STRING, True),
        StructField("interval", STRING, True),
        StructField("start_dt", NTZ, True),
        StructField("end_dt", NTZ, True),
    ]
)

ZONED_RANGE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LONG, True),
        StructField("kind", STRING, True),
        StructField("symbol", STRING, True),
        StructField("exchange", STRING, True),
        StructField("interval", STRING, True),
        StructField("zone", STRING, True),
        StructField("start_local", NTZ, True),
        StructField("end_local", NTZ, True),
    ]
)

SERIES_DELETES_SCHEMA = StructType(
    [
        StructField("delete_id", LONG, True),
        StructField("kind", STRING, True),
        StructField("symbol", STRING, True),
        StructField("exchange", STRING, True),
        StructField("interval", STRING, True),
        StructField("requested_at", INSTANT, True),
    ]
)

# Declared schemas of every table a store exports or ingests, by file name.
INPUT_SCHEMAS = {
    "bar_data": BARS.schema,
    "tick_data": TICKS.schema,
    "bar_overview": BARS.overview_schema,
    "tick_overview": TICKS.overview_schema,
    "bar_feed": BARS.feed_schema,
    "tick_feed": TICKS.feed_schema,
    "venues": VENUES_SCHEMA,
    "bar_periods": BAR_PERIODS_SCHEMA,
    "range_requests": RANGE_REQUESTS_SCHEMA,
    "zoned_range_requests": ZONED_RANGE_REQUESTS_SCHEMA,
    "series_deletes": SERIES_DELETES_SCHEMA,
}
