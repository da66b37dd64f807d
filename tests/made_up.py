"""Test data builders. All names, ids and malformed values in this module are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import CHANNELS, OFFLINE, ONLINE, Channel, ParseRule
from tillhouse.model.tables import TABLES
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.landing import Landing

OPEN_END = datetime(9999, 12, 31, 23, 59, 59)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "boolean": pa.bool_(),
}
_DEFAULT_RAW_VALUES = {
    ParseRule.DATE: "01-02-2000",
    ParseRule.TIME: "15-03-2024 10:00",
    ParseRule.COUNT: "3",
    ParseRule.SIGNED_COUNT: "1",
    ParseRule.AMOUNT: "10.00",
}
_EDGE_CASE_RAW_VALUES = {
    ParseRule.DATE: [
        "01/02/2000",
        "29-02-2024",
        "29-02-2023",
        "01-02/2000",
        "1-2-2000",
        "12-01-2025",
        "01-01-1900",
    ],
    ParseRule.TIME: [
        "15/03/2024 10:00",
        "30-06-2024 23:59",
        "01-07-2024 00:00",
        "24-11-2024 08:00",
        "12-12-2024 00:00",
        "28-12-2024 00:00",
        "11-01-2025 23:59",
        "12-01-2025 00:00",
        "12-01-2025 00:01",
        "15-03-2024 24:00",
        "15-03-2024 10:00\n",
    ],
    ParseRule.COUNT: ["0", "053", "54", "-1", "2147483648", "٣"],
    ParseRule.SIGNED_COUNT: ["-2", "2147483647", "+1", "1.0"],
    ParseRule.AMOUNT: [
        "10.005",
        "-0.005",
        "10.02",
        "99999999.99",
        "99999999.995",
        ".5",
        "1e2",
    ],
}
_EDGE_CASE_LABELS = [
    "A",
    "a",
    " a  b ",
    "b",
    "N.A.",
    "\ta",
    "É ",
    'say "hi", twice',
    "x" * 300,
]
_DEFAULT_KEYS = {
    "product": "product_name1-product_category1-product_brand1-product_material1",
    "delivery": "delivery_type1-shipping_partner1",
    "address": "customer_city1-customer_state1-customer_zip_code1",
    "city": "customer_city1-customer_state1",
}


def make_raw_row(
    channel: Channel, row_num: int = 1, **overrides: object
) -> dict[str, object]:
    """Build a default bulk-load row with a transaction id derived from ``row_num``, then apply ``overrides``."""
    row = {
        column.raw_name: _DEFAULT_RAW_VALUES.get(column.reading, f"{column.raw_name}1")
        for column in channel.columns
    }
    lineage = {
        "insert_dt": datetime(2024, 11, 25),
        "batch_id": 1,
        "load_type": "BULK",
        "source_file_name": f"made_up{channel.file_suffix}",
        "load_dts": datetime(2024, 11, 25),
        "source_row_num": row_num,
    }
    return (
        row
        | {"transaction_id": f"t{row_num}", "discount_applied": "0"}
        | lineage
        | overrides
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with the table's declared schema. Omitted values are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in TABLES[table_name].columns.items()
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_raw_dfs(
    spark: SparkSession, offline: Sequence[dict] = (), online: Sequence[dict] = ()
) -> dict[Channel, DataFrame]:
    """Create a raw DataFrame for each channel. Each input dict overrides fields of one default row."""
    return {
        channel: make_table_df(
            spark,
            channel.raw_table,
            [
                make_raw_row(channel, row_num, **overrides)
                for row_num, overrides in enumerate(rows, 1)
            ],
        )
        for channel, rows in ((OFFLINE, offline), (ONLINE, online))
    }


def make_landing(
    spark: SparkSession,
    offline: Sequence[dict] = (),
    online: Sequence[dict] = (),
    feed: Sequence[dict] | None = None,
) -> Landing:
    return Landing.from_raw(
        make_raw_dfs(spark, offline, online),
        feed and make_table_df(spark, "employee_feed", feed),
    )


def format_csv_line(channel: Channel, row: Mapping[str, object] | None = None) -> str:
    """Format a row as a CSV line in the channel's column order, or return the header if no row is given."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        [row[name] for name in channel.raw_names] if row else channel.raw_names
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_extract(
    path: Path, channel: Channel, rows: Sequence[Mapping[str, object]]
) -> None:
    """Write the rows to a CSV file with the channel's header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{format_csv_line(channel, row)}\n" for row in (None, *rows))
    )


def generate_edge_case_rows(
    seed: int, size: int = 150
) -> dict[str, list[dict[str, object]]]:
    """Generate rows for every input table. Low-cardinality values make ties, duplicates and edge cases frequent."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2022, 5, 1) + timedelta(minutes=20 * step) for step in range(8)
    ]
    employee_keys = [
        "employee_name1-2000-02-01",
        "a-2000-02-01",
        "A-2000-02-01",
        "n.a.-1900-01-01",
        "n.a.",
        "stranger",
        "",
    ]

    def pick(*values: object) -> object:
        return rng.choice(values)

    def generate_raw_rows(channel: Channel) -> list[dict[str, object]]:
        rows = []
        for row_num in range(1, size + 1):
            row = (
                dict(rng.choice(rows))
                if rows and rng.random() < 0.6
                else make_raw_row(channel, rng.randrange(20))
            )
            for column in rng.sample(channel.columns, rng.randrange(6)):
                row[column.raw_name] = pick(
                    None,
                    "",
                    "  ",
                    *_EDGE_CASE_RAW_VALUES.get(column.reading, _EDGE_CASE_LABELS),
                )
            load_type = pick("BULK", "BULK", "BULK", "INCREMENTAL", "bulk", None)
            rows.append(
                row
                | {
                    "source_row_num": row_num,
                    "batch_id": pick(901, 902, 903),
                    "load_type": load_type,
                }
            )
        return rows

    def make_employee_fields() -> dict[str, object]:
        salary = pick(None, Decimal("10.00"), Decimal("20.00"), Decimal("-1.00"))
        return {
            "employee_position": pick(None, "clerk", "Clerk", "n.a.", ""),
            "employee_salary": salary,
        }

    def make_run_fields() -> dict[str, object]:
        status = pick("SUCCESS", "SUCCESS", "FAILED", "STARTED", "success")
        return {
            "status": status,
            "start_ts": pick(*timestamps),
            "end_ts": pick(None, *timestamps),
            "error_message": pick(None, "x"),
        }

    raw_rows = {channel: generate_raw_rows(channel) for channel in CHANNELS}
    lines = []
    for channel in CHANNELS:
        for directory, name in (
            ("/in", "a+b"),
            ("/in/again é%", "a+b"),
            ("", "_c*"),
            ("/in", "done"),
        ):
            for line_no in sorted(rng.sample(range(1, 30), 22)):
                text = format_csv_line(channel, rng.choice(raw_rows[channel]))
                line_text = pick(
                    text,
                    text,
                    text,
                    text,
                    format_csv_line(channel),
                    text + ",",
                    text[:40],
                    '"' + text,
                    " ",
                    None,
                )
                path = f"{directory}/{name}{channel.file_suffix}"
                lines.append(
                    {"file_path": path, "line_no": line_no, "line_text": line_text}
                )
    audit_fields = {
        "source_system": "s",
        "source_table": "t",
        "insert_dt": timestamps[0],
        "update_dt": timestamps[0],
    }
    ids = range(900_001, 900_006)
    return {
        **{channel.raw_table: rows for channel, rows in raw_rows.items()},
        "extract_lines": lines,
        "employee_feed": [
            make_employee_fields()
            | {
                "employee_src_id": pick(None, *employee_keys),
                "transaction_dt": pick(None, datetime(2024, 12, 28), *timestamps),
            }
            for _ in range(40)
        ]
        + [
            make_employee_fields()
            | {
                "employee_src_id": "undated",
                "transaction_dt": pick(None, datetime(1899, 1, 1)),
            }
        ],
        "prior_customers": [
            audit_fields
            | {
                "customer_id": customer_id,
                "customer_src_id": f"key{customer_id}",
                "customer_id_nk": pick("a", "A", ""),
            }
            | {"gender": "g", "marital_status": "m", "address_id": -1}
            for customer_id in ids[:-1]
        ],
        "prior_employees": [
            make_employee_fields()
            | {
                "employee_id": employee_id,
                "employee_src_id": pick(*employee_keys[:3]),
                "is_active": pick(True, False),
            }
            | {"start_dt": start, "end_dt": pick(OPEN_END, *timestamps)}
            for employee_id in ids[:-1]
            for start in rng.sample(timestamps, 5)
        ],
        "prior_transactions": [
            audit_fields
            | {
                "row_sig": f"sig{i}",
                "transaction_id": f"t{i // 3}",
                "transaction_dt": pick(*timestamps),
            }
            | {
                "total_sales": Decimal(i),
                "customer_id": pick(-1, *ids),
                "employee_id": pick(-1, *ids),
            }
            | {"quantity": i, "unit_price": Decimal(1), "discount_applied": Decimal(0)}
            | {
                f"{entity}_id": ids[i % 5]
                for entity in ("product", "promotion", "delivery", "engagement")
            }
            | {"store_id": -1, "city_id": ids[i % 3]}
            for i in range(60)
        ],
        "app_sessions": [
            {
                "session_id": 900_000 + i,
                "role_name": pick(
                    "role_employee_app", "role_customer_app", "ROLE_CUSTOMER_APP"
                ),
                "current_employee_src_id": pick(None, *employee_keys),
                "current_customer_id_nk": pick(
                    None, "", "a", " a", "n.a.", "customer_id1"
                ),
                "allowed_employee_positions": pick(
                    None, "", "clerk,clerk", "Clerk, clerk", "clerk,"
                ),
            }
            for i in range(40)
        ],
        "etl_batch_run": [
            make_run_fields()
            | {
                "batch_id": batch_id,
                "job_name": pick("one", "other"),
                "trigger_type": "MANUAL",
            }
            for batch_id in range(900, 930)
        ],
        "etl_step_run": [
            make_run_fields()
            | {
                "step_run_id": 900_000 + i,
                "batch_id": rng.randrange(900, 935),
                "step_name": pick("s", "S"),
            }
            | {"step_order": pick(None, 10, 20), "rows_inserted": pick(None, 5)}
            for i in range(90)
        ],
        "etl_file_registry": [
            {
                "file_id": 900_000 + i,
                "source_system": system,
                "file_name": name,
                "file_path": name,
                "status": "DONE",
            }
            | {
                "arrival_ts": timestamps[0],
                "batch_id": pick(None, 1, 901),
                "rows_read": pick(None, 0, size),
            }
            for i, (system, name) in enumerate(
                [
                    ("offline", "done_off.csv"),
                    ("offline", "done_on.csv"),
                    ("online", "made_up_on.csv"),
                ]
            )
        ],
        "etl_log": [
            {
                "log_id": 900_000 + i,
                "log_ts": pick(None, *timestamps[:2]),
                "procedure_name": pick("p", "P"),
            }
            | {
                "table_name": pick(None, "n.a.", "t"),
                "status": pick(None, "FAILED"),
                "log_type": pick("ERROR", "error"),
            }
            | {"batch_id": pick(None, 901)}
            for i in range(30)
        ],
        "prior_normalized": [
            audit_fields
            | {
                "table_name": pick(
                    "nf_products",
                    "nf_products",
                    "nf_deliveries",
                    "nf_addresses",
                    "nf_cities",
                    "other",
                )
            }
            | {
                f"{entity}_src_id": pick(key, key, "another", None)
                for entity, key in _DEFAULT_KEYS.items()
            }
            | {f"{entity}_id": pick(None, -7, *ids[:-1]) for entity in _DEFAULT_KEYS}
            | {
                "product_category_id": 1,
                "shipping_partner_id": 1,
                "state_id": pick(None, 1, 1),
                "product_stock": i,
            }
            for i in range(40)
        ],
        "prior_dimensions": [
            audit_fields
            | {
                "table_name": pick(
                    "dim_customers",
                    "dim_products",
                    "dim_deliveries",
                    "dim_employees_scd",
                    "other",
                )
            }
            | {
                f"{entity}_src_id": pick(None, -7, *ids)
                for entity in ("customer", "product", "delivery")
            }
            | {
                f"{entity}_surr_id": pick(None, *ids[:-1])
                for entity in DIMENSION_BY_ENTITY
            }
            | {
                "employee_src_id": pick(*employee_keys[:3]),
                "start_dt": pick(None, *timestamps[-3:]),
                "end_dt": OPEN_END,
            }
            | {"is_active": pick(None, True, True)}
            for _ in range(60)
        ],
        "prior_fact": [
            audit_fields
            | {
                "row_sig": f"sig{i}",
                "transaction_src_id": f"t{i // 3}",
                "total_sales": Decimal(i),
            }
            | {
                "transaction_date": timestamps[0].date()
                - timedelta(days=pick(0, 0, 0, 400)),
                "quantity": i,
            }
            | {
                "unit_price": Decimal(1),
                "discount_applied": Decimal(pick("0", "0", "0", "0.01", "0.02")),
            }
            | {f"{entity}_surr_id": pick(-1, *ids) for entity in DIMENSION_BY_ENTITY}
            for i in rng.choices(range(70), k=70)
        ],
    }


def copy_tables_with_rows(
    source_dir: Path,
    target_dir: Path,
    rows_by_table: Mapping[str, Sequence[dict]],
    keep_source: bool = True,
) -> None:
    """Copy the given input tables from ``source_dir`` to ``target_dir``, appending the extra rows to each."""
    for name, extra_rows in rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        parts = [
            source_table if keep_source else source_table.slice(0, 0),
            pa.Table.from_pylist(list(extra_rows), source_table.schema),
        ]
        pq.write_table(pa.concat_tables(parts), target_dir / f"{name}.parquet")
