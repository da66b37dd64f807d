"""Compare each built-in job with its reference SQL query on sample tables that include edge-case rows."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    get_job,
    get_physical_plan,
)
from tests.made_up import generate_edge_case_rows, copy_tables_with_rows
from tillhouse.functions.keys import KEY_PARTS
from tillhouse.queries.plain_sql import (
    get_omitted_columns,
    build_job_sql,
    list_sql_jobs,
    prepend_shared_ctes,
)

# Composite natural keys by job. Other jobs use their first column as the natural key.
NATURAL_KEYS = {
    "load_nf_geography": ["geo_level", "src_id"],
    "load_nf_lookups": ["lookup_name", "member_name"],
    "load_dim_employees_scd": ["employee_src_id", "start_dt"],
}
SURROGATE_KEY_JOBS = [
    name
    for name in list_sql_jobs()
    if {"nf_id", "surr_id"} & set(get_omitted_columns(name))
]


@pytest.fixture(scope="module")
def results(request, spark, mixed_data):
    """Yield a future for each selected job. Jobs run concurrently because small jobs leave most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(get_job(name), spark, mixed_data) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(name, results, mixed_data):
    result_df = results[name].result()
    assert not result_df.isEmpty()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python", get_physical_plan(result_df)
    )
    assert_matches_sql(name, result_df, mixed_data)


@pytest.mark.parametrize("name", SURROGATE_KEY_JOBS)
def test_surrogate_keys_are_positive_and_map_one_to_one_to_natural_keys(name, results):
    result_df = results[name].result()
    key_cols = NATURAL_KEYS.get(name, result_df.columns[:1])
    scope_cols = [
        column for column in ("geo_level", "lookup_name") if column in result_df.columns
    ]
    rows = result_df.collect()
    key_pairs = {
        (
            tuple(row[column] for column in key_cols),
            (*(row[column] for column in scope_cols), row[-1]),
        )
        for row in rows
    }
    assert all(row[-1] > 0 for row in rows)
    assert (
        len(key_pairs)
        == len({natural for natural, _ in key_pairs})
        == len({surrogate for _, surrogate in key_pairs})
    )


@pytest.mark.parametrize("name", ["load_nf_deliveries"])
def test_delivery_natural_key_comes_from_mapped_row(name, results, mixed_data):
    columns = ["delivery_src_id", "delivery_id_nk", "delivery_status"]
    query = f"SELECT {', '.join(columns)} FROM mapped_deliveries"
    candidates = connect_duckdb(mixed_data).sql(
        prepend_shared_ctes(query, "raw_tables", "sales", "two_loads", "members")
    )
    assert set(map(tuple, results[name].result().select(columns).collect())) <= set(
        candidates.fetchall()
    )


@pytest.mark.parametrize("name", ["merge_employees_type2"])
def test_scd2_merge_reuses_current_ids_and_assigns_unused_ids_to_new_employees(
    name, results, mixed_data
):
    prior_versions = connect_duckdb(mixed_data).sql(
        "SELECT start_dt, employee_id, employee_src_id, is_active FROM prior_employees"
    )
    prior_versions = sorted(prior_versions.fetchall())
    current_ids = {
        src_id: employee_id
        for _, employee_id, src_id, is_active in prior_versions
        if is_active
    }
    rows = results[name].result().collect()
    inserted_rows = [row for row in rows if row.merge_action == "inserted"]
    new_ids = [
        row.employee_id
        for row in inserted_rows
        if row.employee_src_id not in current_ids
    ]

    retained_versions = [
        (row.start_dt, row.employee_id, row.employee_src_id)
        for row in rows
        if row.merge_action != "inserted"
    ]
    assert sorted(retained_versions) == [version[:3] for version in prior_versions]
    assert all(
        row.employee_id == current_ids.get(row.employee_src_id, row.employee_id)
        for row in inserted_rows
    )
    assert (
        new_ids
        and len(set(new_ids)) == len(new_ids)
        and min(new_ids) > max(version[1] for version in prior_versions)
    )


@pytest.mark.parametrize("name", ["load_fact_as_of"])
def test_effective_dated_surrogate_key_identifies_one_version(name, results):
    versions = set(
        results[name]
        .result()
        .select("employee_key", "employee_start_dt", "employee_surr_id")
        .collect()
    )
    assert (
        len(versions)
        == len({row[:2] for row in versions})
        == len({row[2] for row in versions})
    )
    assert all(
        (row.employee_surr_id > 0) == (row.employee_key != "n.a.") for row in versions
    )


@pytest.mark.parametrize("name", ["profile_key_variants"])
def test_configured_key_cardinality_matches_loaded_row_counts(
    name, results, mixed_data
):
    variants = results[name].result().collect()
    loaded_counts = {
        row[1]: row[2]
        for row in connect_duckdb(mixed_data)
        .sql(build_job_sql("master_full_load"))
        .fetchall()
    }
    key_counts = {
        row.entity: row.distinct_keys
        for row in variants
        if row.key_columns == ",".join(KEY_PARTS[row.entity])
    }
    assert all(
        key_counts[entity] == loaded_counts[f"nf_{entity}s"]
        for entity in ("customer", "promotion", "store")
    )
    assert len({(row.entity, row.keyed_rows) for row in variants}) == len(key_counts)


@pytest.mark.parametrize("name", ["dq_full_suite"])
def test_full_dq_suite_metrics_match_reference_sql(name, results, mixed_data):
    queries = {
        (
            "offline_clean",
            "negative quantity",
        ): """
            SELECT count(*) FROM clean WHERE source_name = 'offline' AND quantity < 0""",
        (
            "mapping_products",
            "repeated product_src_id",
        ): """
            SELECT sum(n) FROM (SELECT count(*) AS n FROM mapped_products GROUP BY product_src_id) WHERE n > 1""",
        (
            "online_clean",
            "transaction_id missing from mapping_transactions",
        ): """
            SELECT count(*) FROM clean ANTI JOIN sales USING (transaction_id) WHERE source_name = 'online'""",
        (
            "nf_promotions",
            "end before start",
        ): """
            SELECT count(*) FROM promotions WHERE promotion_end_dt < promotion_start_dt""",
        (
            "fct_transactions",
            "unknown store",
        ): """
            SELECT count(*) FROM sales WHERE source_name = 'offline' AND store_reference = 'n.a.'""",
        (
            "fct_transactions",
            "sales differ from offline_clean and online_clean",
        ): """
            SELECT abs((SELECT sum(total_sales) FROM clean) - (SELECT sum(total_sales) FROM sales))""",
    }
    observed = {
        (row.table_name, row.finding): row.observed
        for row in results[name].result().collect()
    }
    for check, query in queries.items():
        full_query = prepend_shared_ctes(
            query, "raw_tables", "sales", "one_load", "members"
        )
        ((expected,),) = connect_duckdb(mixed_data).sql(full_query).fetchall()
        assert observed[check] == expected > 0, check


@pytest.mark.parametrize(
    "name",
    [
        "master_ingestion_load",
        "master_full_load",
        "dq_source_columns",
        "dq_duplicate_keys",
        "dq_freshness",
        "profile_join_fanout",
        "link_customer_identities",
        "predict_customer_churn",
        "add_fiscal_calendar",
        "dq_star_keys",
        "reconcile_stored_fact",
        "report_daily_sales",
    ],
)
def test_job_handles_empty_tables(name, spark, data_root, tmp_path):
    copy_tables_with_rows(
        data_root / "sf0.001",
        tmp_path,
        dict.fromkeys(generate_edge_case_rows(seed=0), ()),
        keep_source=False,
    )
    assert_matches_sql(name, get_job(name)(spark, str(tmp_path)), str(tmp_path))
