"""Mapping layer: combine each entity's records from both channels into one table and deduplicate sales."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.calendar import timestamp_literal, month_key
from tillhouse.functions.cleaning import is_known, coalesce_unknown
from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import FEED_SOURCE_TABLE, OFFLINE
from tillhouse.model.markers import UNKNOWN_TIMESTAMP
from tillhouse.model.tables import TABLES
from tillhouse.operators.dedup import deduplicate_colocated
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    JoinSpec,
    frequent_values,
    join_all,
    exclude_existing,
)
from tillhouse.operators.layout import MAX_TASK_ROWS, TASK_COLUMN, repartition_balanced
from tillhouse.plans.landing import ARRIVAL_ORDER, Landing, deduplicate_by_arrival
from tillhouse.plans.steps import Step, StepRun, step
from tillhouse.sources.warehouse import Table


def content_columns(table_name: str) -> list[str]:
    return [name for name in TABLES[table_name].columns if name != "insert_dt"]


@dataclass(frozen=True)
class MappedEntity:
    """An entity extracted from cleaned rows. ``copies`` maps target columns to the cleaned columns they copy."""

    name: str
    table: str
    natural_id: str
    copies: Mapping[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return f"{self.natural_id}_nk"

    @property
    def key_column(self) -> str:
        src_id_column = f"{self.name}_src_id"
        return (
            src_id_column
            if src_id_column in TABLES[self.table].columns
            else self.id_column
        )

    def is_described(self) -> Column:
        """Check whether a cleaned row has data for the entity. Stores have no id, so any known key part counts."""
        if self.name == "store":
            return keys.business_key(self.name) != keys.unknown_entity_key(self.name)
        return is_known(self.natural_id)

    def descriptions(self, landing: Landing, *names: str) -> DataFrame:
        """Select the given mapping columns (all by default) from each cleaned row with data for the entity."""
        derived = {name: F.col(source) for name, source in self.copies.items()}
        derived |= {
            self.key_column: keys.business_key(self.name),
            self.id_column: F.col(self.natural_id),
        }
        columns = (
            derived[name].alias(name) if name in derived else name
            for name in names or content_columns(self.table)
        )
        return landing.select(
            *columns, where=self.is_described(), having=[self.natural_id]
        )

    def _distinct(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate entity records. The key is derived from other columns, so it is left out of the shuffle."""
        if self.key_column == self.id_column:
            return source_df.distinct()
        distinct_df = (
            source_df.drop(self.key_column)
            .distinct()
            .withColumn(self.natural_id, F.col(self.id_column))
        )
        return distinct_df.withColumn(
            self.key_column, keys.business_key(self.name)
        ).select(source_df.columns)

    def load(self, run: StepRun) -> RowCounts:
        """Append the distinct records for natural ids not yet loaded from their channel.

        An id's first load can insert several records. Later loads add none for that id unless
        ``admit_new_keys`` allows new business keys.
        """
        source_df = self.descriptions(run.landing)
        new_df = self._distinct(source_df)
        if not run.target.is_empty:
            join_keys = ["source_system", self.id_column]
            if run.rules.admit_new_keys and self.key_column != self.id_column:
                join_keys.append(self.key_column)
            existing_df = run.target.read()
            anti_join = JoinSpec(
                existing_df.select(*join_keys).distinct(),
                join_keys,
                "left_anti",
                cut_from=existing_df,
            )
            new_df = join_all(new_df, [anti_join], keys_like=source_df)
        return run.append(new_df)


CUSTOMER = MappedEntity("customer", "mapping_customers", "customer_id")
STORE = MappedEntity(
    "store", "mapping_stores", "store_location", copies={"store_name": "store_location"}
)
PRODUCT = MappedEntity("product", "mapping_products", "product_id")
PROMOTION = MappedEntity("promotion", "mapping_promotions", "promotion_id")
DELIVERY = MappedEntity("delivery", "mapping_deliveries", "delivery_id")
ENGAGEMENT = MappedEntity("engagement", "mapping_engagements", "engagement_id")
ENTITIES = (CUSTOMER, STORE, PRODUCT, PROMOTION, DELIVERY, ENGAGEMENT)


def read_matching_months(table: Table, rows: DataFrame) -> DataFrame:
    """Read the partitions whose ``month_key`` occurs in ``rows``, without listing any other partition."""
    return table.read(
        partitions=(
            []
            if table.is_empty
            else set(rows.agg(F.collect_set("month_key")).first()[0])
        )
    )


def _observation_time_columns() -> list[Column]:
    observed_ts = F.coalesce("transaction_dt", timestamp_literal(UNKNOWN_TIMESTAMP))
    is_dated = F.col("transaction_dt").isNotNull()
    return [
        observed_ts.alias("observed_ts"),
        month_key(observed_ts).alias("month_key"),
        is_dated.alias("is_dated"),
    ]


def get_offline_observations(landing: Landing) -> DataFrame:
    """Extract the employee's position and salary from each offline sale."""
    return landing.select(
        keys.employee_key().alias("employee_src_id"),
        F.col("employee_name").alias("employee_name_nk"),
        "employee_position",
        "employee_salary",
        "employee_hire_date",
        *_observation_time_columns(),
        "source_system",
        "source_table",
        where=F.col("employee_hire_date").isNotNull(),
        having=["employee_name"],
    )


def get_feed_observations(feed: DataFrame) -> DataFrame:
    """Project the employee feed onto the observation schema. The feed is already typed and skips cleaning."""
    return feed.filter(F.col("employee_src_id").isNotNull()).select(
        "employee_src_id",
        coalesce_unknown("employee_name").alias("employee_name_nk"),
        coalesce_unknown("employee_position").alias("employee_position"),
        "employee_salary",
        "employee_hire_date",
        *_observation_time_columns(),
        F.lit(OFFLINE.source_system).alias("source_system"),
        F.lit(FEED_SOURCE_TABLE).alias("source_table"),
    )


@step("mapping_employees")
def load_employees(run: StepRun) -> RowCounts:
    """Append new employee observations, the input for SCD Type 2 versioning."""
    feed_dfs = (
        []
        if run.landing.employee_feed is None
        else [get_feed_observations(run.landing.employee_feed)]
    )
    offline_df = get_offline_observations(run.landing)
    columns = offline_df.drop("is_dated").columns
    new_df = union_all(
        [
            offline_df.groupBy(columns).agg(F.bool_or("is_dated").alias("is_dated")),
            *feed_dfs,
        ]
    )
    if not run.target.is_empty:
        source_df = union_all([offline_df, *feed_dfs])
        existing_df = read_matching_months(run.target, source_df).select(*columns)
        # Only feed observations are stored with duplicates.
        is_from_feed = F.col("source_table") == FEED_SOURCE_TABLE
        existing_df = existing_df.filter(~is_from_feed).union(
            existing_df.filter(is_from_feed).distinct()
        )
        new_df = join_all(
            new_df,
            [JoinSpec(existing_df, columns, "left_anti", nulls_equal=True)],
            keys_like=source_df,
        )
    return run.append(new_df)


def select_sale_rows(table: Table, landing: Landing) -> DataFrame:
    """Select all sale rows with the source columns that ``table`` needs. Also supports streaming DataFrames."""
    derived_columns = {"insert_dt", *keys.sale_foreign_keys()}
    return landing.sale_rows(
        *(name for name in table.spec.columns if name not in derived_columns)
    )


def get_new_sale_lines(sales_df: DataFrame, table: Table) -> DataFrame:
    """Return the first row to arrive for each ``row_sig`` that is not already in the table.

    The signature includes the sale timestamp, so only the batch's month partitions can contain matches, and
    the shuffle that repartitions new months also colocates duplicates. Rows are deduplicated before that shuffle
    only if those partitions already have data, or if one timestamp has too many rows for a task. Composite keys
    are built last, so only their components are shuffled.
    """
    max_ts_count = F.get(frequent_values(F.xxhash64("transaction_dt"), 1), 0)[
        "count"
    ].alias("at_one_time")
    month_stats = (
        sales_df.groupBy("month_key")
        .agg(F.count("*").alias("rows"), max_ts_count)
        .collect()
    )
    month_counts = {row.month_key: row.rows for row in sorted(month_stats)}
    if table.paths(partitions=month_counts) or any(
        (row.at_one_time or 0) > MAX_TASK_ROWS / 4 for row in month_stats
    ):
        lines_df = exclude_existing(
            deduplicate_by_arrival(sales_df),
            table.read(partitions=month_counts),
            ["row_sig"],
        )
        lines_df = repartition_balanced(
            lines_df, "month_key", month_counts, "row_sig", digests=["row_sig"]
        )
    else:
        partitioned_df = repartition_balanced(
            sales_df, "month_key", month_counts, "transaction_dt", digests=["row_sig"]
        )
        lines_df = deduplicate_colocated(
            partitioned_df,
            ["month_key", "transaction_dt", "row_sig", TASK_COLUMN],
            ARRIVAL_ORDER,
        )
    if table.spec.name != "mapping_transactions":
        return lines_df
    keyed_df = lines_df.withColumn(
        "promotion_id", F.col("promotion_id_nk")
    ).withColumns(keys.sale_foreign_keys())
    return keyed_df.fillna(-1, ["week_of_year", "month_of_year"])


@step("mapping_transactions")
def transactions(run: StepRun) -> RowCounts:
    """Append new, deduplicated sale lines with their foreign keys, key components and lineage columns."""
    return run.append(
        get_new_sale_lines(select_sale_rows(run.target, run.landing), run.target)
    )


STEPS = (
    *(
        Step(entity.table, entity.load, rereads_for="admit_new_keys")
        for entity in ENTITIES
    ),
    load_employees,
    transactions,
)
