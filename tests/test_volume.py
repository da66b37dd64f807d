"""Tests for the shuffle, broadcast and write volume of a load. All test data is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.made_up import make_landing
from tillhouse.functions.packing import pack_key, unpack_key
from tillhouse.model.channels import OFFLINE
from tillhouse.model.tables import FACT_TABLE, TableSpec
from tillhouse.operators.joins import (
    JoinSpec,
    estimate_size_bytes,
    join_all,
    exclude_existing,
    prefilter_by_bitmap,
)
from tillhouse.operators.layout import (
    ROW_POSITION_COLUMNS,
    PositionedRows,
    repartition_balanced,
)
from tillhouse.operators.numbering import infer_id_offset_expr
from tillhouse.operators.running import (
    with_running_aggregates_unique,
    count_before,
    min_after,
)
from tillhouse.plans import mapping
from tillhouse.plans.adoption import adopt
from tillhouse.plans.fact import rebuild_month
from tillhouse.plans.load import run_load
from tillhouse.quality.gate import repeats_per_file
from tillhouse.quality.losses import diagnose_unknown_references
from tillhouse.quality.suite import (
    CHILD,
    MATCHED,
    PARENT,
    UNIQUE,
    QualityCase,
    KeyProbe,
    run_cases,
)
from tillhouse.sources.warehouse import Warehouse

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def written(monkeypatch):
    """Capture Parquet writes and return a lookup of written DataFrames by table or temporary folder prefix."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, *args, **kwargs):
        dfs_by_path[path] = writer._df
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return lambda prefix: [
        df for path, df in dfs_by_path.items() if path.split("/")[-2].startswith(prefix)
    ]


def find_shuffles(df) -> list[str]:
    return re.findall(r"- Exchange (.*)", get_physical_plan(df))


def resent(spark, sales: int, copies: int):
    """Build a landing of ``sales`` sales at one timestamp, each sent ``copies`` times with increasing quantity."""
    row_id = F.col("id")
    overrides = {
        "transaction_id": (row_id % sales).cast("string"),
        "source_row_num": row_id,
        "quantity": (row_id / sales).cast("int"),
    }
    ids_df = spark.range(sales * copies)
    return make_landing(spark, [{}]).transform(
        lambda df: ids_df.crossJoin(F.broadcast(df)).withColumns(overrides)
    )


def test_sale_lines_of_new_months_are_shuffled_once(spark, warehouse, written):
    run_load(warehouse, resent(spark, sales=6000, copies=2), ["mapping_transactions"])
    assert len(find_shuffles(*written("mapping_transactions"))) == 1
    assert warehouse["mapping_transactions"].read().groupBy(
        "quantity"
    ).count().collect() == [(0, 6000)]


def test_sales_with_same_timestamp_are_distributed_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.layout.MAX_TASK_ROWS", 10_000)
    table = warehouse["mapping_transactions"]
    lines_df = mapping.get_new_sale_lines(
        mapping.select_sale_rows(table, resent(spark, sales=30_000, copies=2)), table
    )
    sizes = Counter(lines_df.select(F.spark_partition_id(), "quantity").collect())
    assert (
        sizes.total() == 30_000
        and max(sizes.values()) < 6000
        and {row.quantity for row in sizes} == {0}
    )


def test_repartition_splits_large_partitions_and_coalesces_small_ones(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.layout.MAX_TASK_ROWS", 1000)
    df = spark.range(5000).withColumn(
        "month_key", F.least((F.col("id") / 500).cast("int"), F.lit(2))
    )
    repartitioned_df = repartition_balanced(
        df, "month_key", {0: 500, 1: 500, 2: 4000}, "id"
    )
    sizes = Counter(
        repartitioned_df.select("month_key", F.spark_partition_id()).collect()
    )
    assert (
        set(sizes) == {(0, 0), (1, 0), (2, 1), (2, 2), (2, 3), (2, 4)}
        and max(sizes.values()) < 1200
    )


@pytest.mark.parametrize(
    "entity", mapping.ENTITIES[:-1], ids=lambda entity: entity.name
)
def test_entity_attributes_are_shuffled_without_business_key(
    spark, warehouse, written, entity
):
    landing = make_landing(spark, [{}, {}])
    run_load(warehouse, landing, [entity.table])
    (shuffle,) = find_shuffles(*written(entity.table))
    assert entity.key_column not in shuffle
    assert warehouse[entity.table].read().drop(
        "insert_dt"
    ).collect() == entity.descriptions(landing).take(1)


def test_deduplicating_against_migrated_lines_avoids_signature_shuffle(
    spark, warehouse, written, settings, tmp_path
):
    legacy = Warehouse(spark, str(tmp_path / "earlier"))
    run_load(legacy, make_landing(spark, [{}]), ["nf_transactions"])
    signature = F.when(F.col("id") == 0, F.col("row_sig")).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    history_df = (
        spark.range(50_000)
        .crossJoin(legacy["nf_transactions"].read())
        .withColumn("row_sig", signature)
    )
    adopt(warehouse, "nf_transactions", history_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    run_load(warehouse, make_landing(spark, [{}, {}]), ["nf_transactions"])
    assert not any(
        "row_sig" in shuffle
        for shuffle in find_shuffles(written("nf_transactions")[-1])
    )
    assert [
        line.transaction_id
        for line in warehouse["nf_transactions"].read(after_version=1).collect()
    ] == ["t2"]


def test_bitmap_prefilter_keeps_all_matches_and_isolates_saturated_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins._BITMAP_WORDS", 16)
    df = spark.range(10_000).withColumn("kind", F.explode(F.lit(["rare", "common"])))
    lookup_df = df.filter("kind = 'common' OR id < 10")
    candidates = Counter(prefilter_by_bitmap(df, lookup_df, "kind", "id").collect())
    assert (
        Counter(lookup_df.collect()) <= candidates
        and max(candidates.values()) == 1
        and candidates.total() < 10_200
    )


def test_resolved_references_are_filtered_out_before_shuffle(
    spark, warehouse, written, settings
):
    run_load(
        warehouse,
        make_landing(spark, [{}, {"customer_id": None, "gender": None}]),
        ["nf_transactions"],
    )
    settings(NO_BROADCAST)
    (diagnosis,) = (
        diagnose_unknown_references(warehouse)
        .select("reference_name", "missing_parts", "reason")
        .collect()
    )
    assert diagnosis == ("customer", ["customer_id", "gender"], "incomplete")
    (unresolved_df,) = (df for df in written("rows-") if "missing_parts" in df.columns)
    assert re.search(
        r"Exchange hashpartitioning\(row_sig.*BroadcastHashJoin",
        get_physical_plan(unresolved_df),
        re.DOTALL,
    )


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_running_aggregates_bucket_only_hot_keys_by_hour(spark, settings, hot_rows):
    settings(NO_BROADCAST)
    key = F.when(F.col("id") < hot_rows, -1).otherwise(F.col("id") % 500)
    df = spark.range(5000).select(
        "id", key.alias("key"), F.timestamp_seconds(F.col("id") * 60).alias("time")
    )
    result = with_running_aggregates_unique(
        df, ["key"], "time", earlier=count_before(), following=min_after(F.col("id"))
    )
    assert (
        any("_hour" in shuffle for shuffle in find_shuffles(result))
        if hot_rows
        else len(find_shuffles(result)) == 1
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    expected = df.selectExpr(
        "key", "id", "time", f"row_number() {window} - 1", f"lead(id) {window}"
    )
    assert Counter(result.collect()) == Counter(expected.collect())


def test_sale_lines_skip_lookups_for_other_channel_entities(
    spark, warehouse, monkeypatch, settings
):
    settings(NO_BROADCAST)
    lookup_counts = Counter()

    def spy_join_all(df, joins, keys_like=None):
        if "row_sig" in df.columns:
            lookup_counts.update(
                dict.fromkeys((join.on[0] for join in joins), df.count())
            )
        return join_all(df, joins, keys_like)

    monkeypatch.setattr("tillhouse.plans.normalized.join_all", spy_join_all)
    run_load(warehouse, make_landing(spark, [{}]), ["nf_transactions"])
    assert (lookup_counts["employee_src_id"], lookup_counts["engagement_src_id"]) == (
        1,
        0,
    )
    (line,) = warehouse["nf_transactions"].read().collect()
    assert line.employee_id > 0 and line.engagement_id == -1


def test_fact_joins_large_dimension_only_when_members_are_missing(
    spark, warehouse, written, settings
):
    sale = {"transaction_date": "10-01-2024 09:00"}
    run_load(warehouse, make_landing(spark, [sale]))
    run_load(
        warehouse, make_landing(spark, [sale | {"customer_id": "other", "gender": "x"}])
    )

    def rebuild_and_collect() -> list:
        rebuild_month(warehouse, 2024, 1)
        return sorted(
            warehouse[FACT_TABLE].read().drop("insert_dt", "update_dt").collect()
        )

    expected = rebuild_and_collect()
    settings(NO_BROADCAST)
    assert (
        rebuild_and_collect() == expected
        and len({line.customer_surr_id for line in expected} - {-1}) == 2
    )
    assert not any(
        "customer_id" in shuffle for shuffle in find_shuffles(written(FACT_TABLE)[-1])
    )

    warehouse["dim_customers"].replace(
        warehouse["dim_customers"].read().filter("gender <> 'x'")
    )
    assert [line.customer_surr_id for line in rebuild_and_collect()].count(-1) == 1


def test_infer_id_offset_expr_returns_none_for_interleaved_offsets(spark):
    dimension_df = spark.range(4).withColumn(
        "surrogate", F.col("id") + F.col("id") % 2 * 10
    )
    assert infer_id_offset_expr(dimension_df, "id", "surrogate") is None


def test_stored_signature_compresses_below_its_hex_length(spark, warehouse):
    table = warehouse.table(
        TableSpec(
            "lines",
            {"row_sig": "string", "month_key": "int"},
            partition_column="month_key",
        )
    )
    table.append(
        spark.range(20_000).selectExpr(
            "md5(string(id)) AS row_sig", "202401 AS month_key"
        )
    )
    assert (
        table.read().distinct().count() == 20_000
        and estimate_size_bytes(table.read()) < 22 * 20_000
    )


def test_fact_month_with_small_lookups_is_not_repartitioned(spark, warehouse, written):
    run_load(
        warehouse, make_landing(spark, [{"transaction_date": "10-01-2024 09:00"}, {}])
    )
    assert (
        rebuild_month(warehouse, 2024, 1).inserted == 1
        and warehouse[FACT_TABLE].read().count() == 2
    )
    assert not any(
        "month_key" in shuffle for shuffle in find_shuffles(written(FACT_TABLE)[-1])
    )


def test_existing_offline_observations_are_not_shuffled_before_join(
    spark, warehouse, monkeypatch
):
    lookup_dfs = []

    def spy_join_all(df, joins, keys_like=None):
        lookup_dfs.extend(join.members for join in joins)
        return join_all(df, joins, keys_like)

    monkeypatch.setattr(mapping, "join_all", spy_join_all)
    run_load(warehouse, make_landing(spark, [{}]), ["mapping_employees"])
    run_load(
        warehouse,
        make_landing(spark, [{}, {"employee_salary": "777"}]),
        ["mapping_employees"],
    )
    assert not find_shuffles(
        lookup_dfs[0].filter(F.col("source_table") == OFFLINE.source_table)
    )
    assert warehouse["mapping_employees"].read().count() == 2


def test_large_table_signatures_are_not_broadcast(spark, warehouse, settings):
    landing = resent(spark, sales=6000, copies=2)
    table = warehouse["mapping_transactions"]
    run_load(warehouse, landing, ["mapping_transactions"])
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(table.read()) // 10
            )
        }
    )
    new_df = exclude_existing(landing.sale_lines(), table.read(), ["row_sig"])
    duplicates_df = repeats_per_file(landing, table)
    assert "BroadcastHashJoin" not in get_physical_plan(new_df) + get_physical_plan(
        duplicates_df
    )
    assert new_df.isEmpty() and duplicates_df.first().repeated_signature == 6000


def test_pack_key_halves_digest_size_and_round_trips_any_key(spark):
    values = ["0f" * 16, "0F" * 16, "0f" * 16 + "\n", "\x0f" * 16, "abc", "é", "", None]
    df = (
        spark.range(1)
        .select(F.explode(F.lit(values)).alias("text"))
        .select(pack_key("text").alias("key"))
    )
    keys, unpacked = zip(*df.select("key", unpack_key("key")).collect())
    assert (
        list(unpacked) == values
        and len(keys[0]) == 17
        and len(set(keys)) == len(values)
    )


def test_quality_cases_in_same_domain_share_one_key_shuffle(spark):
    key = F.md5(F.nullif("id", F.lit(0)).cast("string"))
    tables = {
        "stored": spark.range(5).union(spark.range(2)),
        "landed": spark.range(4).union(spark.range(4)),
    }
    parent_probe = KeyProbe("landed", key, PARENT)
    probes_by_case = {
        "repeated": [KeyProbe("stored", key, UNIQUE)],
        "missing": [KeyProbe("stored", key, CHILD), parent_probe],
        "rows": [KeyProbe("stored", key, MATCHED), parent_probe],
        "amounts": [
            KeyProbe("stored", key, MATCHED, F.nullif("id", F.lit(2))),
            parent_probe,
        ],
    }
    cases = [
        QualityCase("stored", name, "unit", "integrity", "HIGH", probes, domain="sale")
        for name, probes in probes_by_case.items()
    ]
    results = run_cases(tables, cases)
    (key_shuffle,) = (
        shuffle for shuffle in find_shuffles(results) if "key#" in shuffle
    )
    assert "case_no" not in key_shuffle
    assert {
        row.finding: (row.observed, row.checked, row.example_key)
        for row in results.collect()
    } == {
        "repeated": (2, 5, md5(b"1").hexdigest()),
        "missing": (1, 5, md5(b"4").hexdigest()),
        "rows": (4, 0, None),
        "amounts": (5, 0, None),
    }


def count_sale_line_shuffles(df) -> int:
    """Count the shuffles whose input includes the ``total_sales`` column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput.*total_sales", plan))


def test_sale_lines_are_shuffled_once_with_multiple_large_lookups(
    spark, warehouse, written, settings
):
    settings(NO_BROADCAST)
    run_load(
        warehouse,
        make_landing(spark, [{}, {"customer_id": None, "gender": None}]),
        ["nf_transactions"],
    )
    assert count_sale_line_shuffles(*written("nf_transactions")) == 1
    customer_ids = sorted(
        line.customer_id for line in warehouse["nf_transactions"].read().collect()
    )
    assert customer_ids == [-1, warehouse["nf_customers"].members().first().customer_id]


def test_positional_lookup_matches_left_join_with_hot_key(spark, settings, tmp_path):
    settings(NO_BROADCAST)
    columns = (
        "int(id % 3) AS month",
        "md5(string(id)) AS sig",
        "if(id % 2 = 0, 0, nullif(id, 1)) AS key",
    )
    spark.range(12_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "rows"), partitionBy="month"
    )
    source_df = spark.read.parquet(str(tmp_path / "rows"))
    lookup_df = spark.range(9000).selectExpr("id AS key", "id + 7 AS answer")
    positioned = PositionedRows.of(source_df, "month")
    matched_df = join_all(
        positioned.rows, [JoinSpec(lookup_df, ["key"], "inner")]
    ).select(*ROW_POSITION_COLUMNS, "answer")
    result = positioned.gather(positioned.rows, [matched_df], "sig").drop(
        *ROW_POSITION_COLUMNS
    )
    assert positioned.tasks > 1 and "_salt" in get_physical_plan(matched_df)
    assert Counter(result.collect()) == Counter(
        source_df.join(lookup_df, "key", "left")[result.columns].collect()
    )


def test_fact_month_with_large_lookups_is_shuffled_once(
    spark, warehouse, written, settings
):
    sale = {"transaction_date": "10-01-2024 09:00"}
    run_load(
        warehouse,
        make_landing(spark, [sale, sale | {"employee_name": "other"}], [sale]),
    )
    before = sorted(
        warehouse[FACT_TABLE].read().drop("insert_dt", "update_dt").collect()
    )
    settings(NO_BROADCAST)
    rebuild_month(warehouse, 2024, 1)
    assert count_sale_line_shuffles(written(FACT_TABLE)[-1]) == 1
    assert (
        sorted(warehouse[FACT_TABLE].read().drop("insert_dt", "update_dt").collect())
        == before
    )
    assert len({line.employee_surr_id for line in before}) == 3


def test_string_columns_are_packed_for_shuffle_and_restored_unchanged(spark):
    # Synthetic strings, including the control characters used by packing and invalid UTF-8 bytes.
    values = F.lit(
        [b"plain", b"", None, b"\x1f", b"\x1e", b"a\x1fb", "é".encode(), b"\xff"]
    ).cast("array<string>")
    df = spark.range(1).withColumn("month_key", F.lit(1))
    for name in ("one", "two", "three"):
        df = df.withColumn(name, F.explode(values))
    repartitioned_df = repartition_balanced(df, "month_key", {1: 512}, "id")
    plan = spark._jvm.PythonSQLUtils.explainString(
        repartitioned_df._jdf.queryExecution(), "formatted"
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput(.*)", plan)
    assert "two#" not in shuffle_input
    hex_columns = [F.hex(name) for name in ("one", "two", "three")]
    assert Counter(repartitioned_df.select(hex_columns).collect()) == Counter(
        df.select(hex_columns).collect()
    )


def test_sale_line_deduplication_breaks_ties_with_single_sort(spark, warehouse):
    table = warehouse["mapping_transactions"]
    landing = resent(spark, sales=10, copies=3).transform(
        lambda df: df.withColumn("source_row_num", F.lit(1))
    )
    lines_df = mapping.get_new_sale_lines(
        mapping.select_sale_rows(table, landing), table
    )
    assert (
        "SortAggregate" not in get_physical_plan(lines_df)
        and get_physical_plan(lines_df).count("- Sort [") == 1
    )
    assert [line.quantity for line in lines_df.collect()] == [0] * 10
