"""Landing layer: cleaned, typed rows for each channel and the sale lines derived from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.calendar import month_key
from tillhouse.functions.cleaning import clean_value
from tillhouse.model.channels import BULK, CHANNELS, Channel
from tillhouse.model.markers import UNKNOWN_TEXT
from tillhouse.model.tables import LINEAGE_COLUMNS, SALE_KEY_PARTS, TEXT
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.frames import union_all
from tillhouse.sources.inputs import read_optional_input, read_raw
from tillhouse.sources.warehouse import Table, Versions, Warehouse

# Sort columns that define the arrival order of rows within a channel.
ARRIVAL_ORDER = ("is_increment", "batch_id", "file_path", "source_row_num")


@cache
def _clean_columns(channel: Channel) -> tuple[Column, ...]:
    return tuple(
        clean_value(F.col(column.raw_name), column.reading).alias(column.name)
        for column in channel.columns
    )


def standardize(
    raw_df: DataFrame, channel: Channel, *extra_columns: Column
) -> DataFrame:
    """Clean each raw row and keep its lineage columns. This is a pure projection, so Spark prunes unused columns."""
    return raw_df.select(*_clean_columns(channel), *LINEAGE_COLUMNS, *extra_columns)


def is_increment() -> Column:
    """Return a predicate for incremental rows: any whose load type is not exactly ``BULK``, including null."""
    return ~F.col("load_type").eqNullSafe(BULK)


@cache
def _derived_columns(channel: Channel) -> dict[str, Column]:
    """Return the derived column expressions that can be selected by name alongside the clean columns."""
    missing_key_defaults = {
        name: F.lit(UNKNOWN_TEXT if data_type == TEXT else None).cast(data_type)
        for name, data_type in SALE_KEY_PARTS.items()
        if not channel.has(name)
    }
    natural_ids = {
        f"{entity}_id_nk": (
            F.col(f"{entity}_id")
            if channel.has(f"{entity}_id")
            else F.lit(UNKNOWN_TEXT)
        )
        for entity in ("customer", "product", "promotion", "delivery", "engagement")
    }
    derived = {
        "source_name": F.lit(channel.name),
        "source_system": F.lit(channel.source_system),
        "source_table": F.lit(channel.source_table),
        "is_increment": is_increment(),
        "row_sig": keys.row_signature(channel),
        "month_key": month_key("transaction_dt"),
    }
    derived |= missing_key_defaults | natural_ids | keys.sale_foreign_keys(channel.has)
    return {name: column.alias(name) for name, column in derived.items()}


@dataclass(frozen=True)
class Landing:
    """The input to a load: each channel's clean rows and an optional employee feed.

    A stored landing also tracks its source ``tables`` and the transformations applied to them (``changes``),
    so that a step can read incrementally and skip data it has already processed.
    """

    clean: Mapping[Channel, DataFrame]
    employee_feed: DataFrame | None = None
    tables: Mapping[Channel, Table] = field(default_factory=dict)
    changes: Sequence[Callable[[DataFrame], DataFrame]] = ()

    @classmethod
    def from_raw(
        cls, raw: Mapping[Channel, DataFrame], employee_feed: DataFrame | None = None
    ) -> Landing:
        return cls(
            {channel: standardize(df, channel) for channel, df in raw.items()},
            employee_feed,
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        channels: Sequence[Channel] = CHANNELS,
        with_feed: bool = False,
    ) -> Landing:
        """Create a landing from exported raw tables."""
        feed_df = (
            read_optional_input(spark, folder, "employee_feed") if with_feed else None
        )
        return cls.from_raw(read_raw(spark, folder, channels), feed_df)

    @classmethod
    def stored(
        cls, warehouse: Warehouse, employee_feed: DataFrame | None = None
    ) -> Landing:
        """Create a landing from the clean tables as of the last ingestion."""
        tables = {
            channel: warehouse[channel.clean_table].pinned() for channel in CHANNELS
        }
        return cls(
            {channel: table.read() for channel, table in tables.items()},
            employee_feed,
            tables,
        )

    @property
    def versions(self) -> Versions:
        """The source table versions, or an empty mapping if a transformation may have filtered out rows."""
        return (
            {}
            if self.changes
            else {
                table.spec.name: table.state.version for table in self.tables.values()
            }
        )

    def after(self, consumed: Versions) -> Landing:
        """Return a landing that excludes rows already present in the given table versions."""
        new_rows = {
            channel: reduce(
                DataFrame.transform, self.changes, table.read(consumed[table.spec.name])
            )
            for channel, table in self.tables.items()
            if table.spec.name in consumed
        }
        return replace(self, clean={**self.clean, **new_rows})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.clean.values()), self.employee_feed).sparkSession

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Landing:
        """Return a landing with a transformation, such as a filter, applied to each channel's rows."""
        transformed = {channel: func(df) for channel, df in self.clean.items()}
        return replace(self, clean=transformed, changes=(*self.changes, func))

    def bulk(self) -> Landing:
        """Return the initial load's rows, without the employee feed, which belongs to the incremental load."""
        return replace(
            self.transform(lambda df: df.filter(~is_increment())), employee_feed=None
        )

    def increment(self) -> Landing:
        return self.transform(lambda df: df.filter(is_increment()))

    def per_channel(
        self,
        query: Callable[[Channel, DataFrame], DataFrame],
        having: Sequence[str] = (),
    ) -> DataFrame:
        """Run a query on each channel that has the ``having`` columns and union the results."""
        results = [
            query(channel, df)
            for channel, df in self.clean.items()
            if channel.has(*having)
        ]
        if not results:
            raise ValueError(f"No landed channel has the columns {list(having)}")
        return union_all(results)

    def select(
        self,
        *columns: str | Column,
        where: Column | None = None,
        having: Sequence[str] = (),
    ) -> DataFrame:
        """Select columns from the clean rows of all channels.

        These derived columns can also be selected by name: ``source_name``, ``source_system``,
        ``source_table``, ``is_increment``, ``row_sig``, ``month_key``, the natural ids (``customer_id_nk``,
        ...), a sale's foreign keys (``customer_src_id``, ...) and the other channel's key columns.
        """

        def project(channel: Channel, df: DataFrame) -> DataFrame:
            derived = _derived_columns(channel)
            select_exprs = (
                derived.get(column, column) if isinstance(column, str) else column
                for column in columns
            )
            return (df if where is None else df.filter(where)).select(*select_exprs)

        return self.per_channel(project, having)

    def sale_rows(self, *columns: str | Column) -> DataFrame:
        """Return all sale rows, including duplicates, with their row signature and arrival order columns."""
        required_columns = ("row_sig", *ARRIVAL_ORDER)
        extra_columns = (
            column
            for column in columns
            if not (isinstance(column, str) and column in required_columns)
        )
        return self.select(*required_columns, *extra_columns, where=keys.is_sale())

    def sale_lines(self, *columns: str | Column) -> DataFrame:
        """Return one sale row per signature, taking the given columns from the earliest arrival."""
        return deduplicate_by_arrival(self.sale_rows(*columns))


def deduplicate_by_arrival(sale_rows: DataFrame) -> DataFrame:
    """Deduplicate by row signature, keeping the earliest arrival."""
    return deduplicate_by_min(sale_rows, ["row_sig"], ARRIVAL_ORDER)
