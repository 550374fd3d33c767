"""Generate small input tables that cover many edge cases. All values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.columns import MODEL_FEATURES
from holdfast.sources.tables import SCHEMAS

START = datetime(2021, 1, 1)

# Synthetic CSV records, many deliberately malformed, each paired with its expected parsing outcome.
RECORDS = [
    ("1,A,mug,2,2022-05-01 10:00:00,3.50,120,Here", "kept"),
    ('C2,A,"mug, 9"" wide",-1,2022-05-01 23:59:59,3.5,120.0,Here', "kept"),
    ('"","","","","",7,"121",""', "kept"),
    (" c3 , A ,back\\slash,007,2024-02-29 00:00:00,0.01,000122, ", "kept"),
    (
        '4,A,"'
        + 'long, ""quoted"" ' * 3000
        + '",1,2022-05-02 08:00:00,1,999999999999999999.0,小',
        "kept",
    ),
    ('5,A,"""",999999999,2022-05-02 08:00:00,1.00,123,Here', "kept"),
    (None, "blank"),
    ("", "blank"),
    (
        "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country",
        "header",
    ),
    ('"invoice_no",cut off', "header"),
    ("invoice_no", "header"),
    (" ", "bad_shape"),
    ("1,A,mug,2,2022-05-01 10:00:00,3.50,120", "bad_shape"),
    ("1,A,mug,2,2022-05-01 10:00:00,3,50,120,Here", "bad_shape"),
    ('1,A,"mug,2,2022-05-01 10:00:00,3.50,120,Here', "bad_shape"),
    ('1,A,9" mug,2,2022-05-01 10:00:00,3.50,120,Here', "bad_shape"),
    ('1,A,"mug"s,2,2022-05-01 10:00:00,3.50,120,Here', "bad_shape"),
    (
        "Invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country",
        "bad_quantity",
    ),
    ("1,A,mug, 2,not a date,3.50,120,Here", "bad_quantity"),
    ("1,A,mug,+2,2022-05-01 10:00:00,3.50,120,Here", "bad_quantity"),
    ("1,A,mug,1234567890,2022-05-01 10:00:00,3.50,120,Here", "bad_quantity"),
    ("1,A,mug,2,2023-02-29 10:00:00,3.50,120,Here", "bad_date"),
    ("1,A,mug,2,2022-05-01 24:00:00,3.50,120,Here", "bad_date"),
    ("1,A,mug,2,2022-05-01 10:00:60,3.50,120,Here", "bad_date"),
    ("1,A,mug,2,2022-5-1 10:00:00,3.50,120,Here", "bad_date"),
    ("1,A,mug,2,2022-05-01T10:00:00,3.50,120,Here", "bad_date"),
    ('1,A,mug,2,2022-05-01 10:00:00,"3,50",120,Here', "bad_price"),
    ("1,A,mug,2,2022-05-01 10:00:00,3.505,120,Here", "bad_price"),
    ("1,A,mug,2,2022-05-01 10:00:00,.50,120,Here", "bad_price"),
    ("1,A,mug,2,2022-05-01 10:00:00,3.50,120.00,Here", "bad_customer"),
    ("1,A,mug,2,2022-05-01 10:00:00,3.50,-120,Here", "bad_customer"),
    (",,,,,,,", "no_customer"),
    ("1,A,mug,-0,2022-05-01 10:00:00,,120,Here", "zero_quantity"),
    ("1,A,mug,2,2022-05-01 10:00:00,,120,Here", "no_price"),
    ("1,A,mug,2,2022-05-01 10:00:00,-0.00,120,Here", "no_price"),
]


def invoice_lines(rng):
    """Generate skewed lines (a third for one customer), reusing invoice numbers across months and customers."""
    invoice_numbers = [
        None,
        "",
        " 7",
        "7",
        "c7",
        "C7",
        "C8",
        "é",
        "\U0001f381",
        "ｚ",
        *map(str, range(20)),
    ]
    rows = []
    for _ in range(1500):
        invoice_date = START + timedelta(
            rng.randrange(470), rng.choice([0, 86399, 43200])
        )
        row = {
            "invoice_no": rng.choice(invoice_numbers),
            "quantity": rng.choice([None, None, 0, -3, -1, 1, 1, 2, 3, 3_000_000_000]),
            "invoice_date": invoice_date if rng.random() > 0.03 else None,
            "unit_price": rng.choice(
                [
                    None,
                    *map(Decimal, ("0", "-1", "0.10", "0.10", "0.20", "0.30", "19.99")),
                ]
            ),
            "customer_id": rng.choice(
                [1, rng.randrange(-3, 12), rng.choice([None, *range(12, 200)])]
            ),
            "loaded_at": invoice_date + timedelta(rng.choice([0, 1, 1, 1, 2, 20])),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    late_arrival_override = {"loaded_at": max(row["loaded_at"] for row in rows)}
    return rows + [row | late_arrival_override for row in rows[:25]]


def invoice_exports(rng):
    """Generate up to three deliveries per file. One file's latest delivery has no valid records."""
    deliveries = [
        ("a.csv", 0),
        ("b=1 %.csv", 0),
        ("a.csv", 2),
        ("gone.csv", 1),
        ("A.csv", 4),
        ("a.csv", 3),
    ]
    rows = [
        (name, day, text)
        for name, day in deliveries
        for text, _ in rng.choices(RECORDS, k=40) + RECORDS
    ]
    rows.append(("gone.csv", 5, None))
    return [
        dict(
            record_id=i,
            file_name=name,
            delivered_at=START + timedelta(day, microseconds=day),
            record_text=text,
        )
        for i, (name, day, text) in enumerate(rng.sample(rows, len(rows)))
    ]


def outlet_exports(rng):
    """Generate redeliveries that repeat, update and delete sales. One superseded sale is dated long after the rest."""

    def generate_sales(count, days=range(470)):
        timestamps = (START + timedelta(rng.choice(days), 3600) for _ in range(count))
        return [
            f"{rng.randrange(9)},A,mug,{rng.randint(-2, 4)},{ts},1.10,{rng.randrange(230)},"
            for ts in timestamps
        ]

    unchanged_sales = generate_sales(30)
    changed_sales = generate_sales(60)
    deliveries = [
        ("same.csv", 0, unchanged_sales),
        ("same.csv", 1, unchanged_sales[::-1]),
        ("changed.csv", 0, [*changed_sales, *generate_sales(1, [560]), '1,"cut']),
        ("changed.csv", 2, generate_sales(20)),
        ("changed.csv", 9, changed_sales[:30] + generate_sales(30)),
        ("emptied.csv", 3, generate_sales(30)),
        ("emptied.csv", 4, ["invoice_no"]),
    ]
    rows = [
        (name, START + timedelta(day), text)
        for name, day, texts in deliveries
        for text in texts
    ]
    columns = "record_id", "file_name", "delivered_at", "record_text"
    return [dict(zip(columns, (i, *row))) for i, row in enumerate(rows)]


def customer_snapshots(rng):
    """Generate snapshots with one constant feature and one that has no finite values before the test period."""
    rows = []
    for step in range(7):
        for customer_id in rng.sample(range(60), 45):
            recency = rng.randrange(1, 9)
            revenue = rng.choice([None, nan, inf, -inf, -0.0, *range(-2, 9)])
            churned = int(rng.random() < recency / 9)
            rows.append(
                {
                    "cutoff_date": date(2021, 7, 1) + timedelta(45 * step),
                    "customer_id": customer_id,
                    "net_revenue_obs": revenue,
                    "avg_revenue_per_line_obs": revenue and -revenue / 3,
                    "recency_days_obs": recency,
                    "tenure_days_obs": recency + rng.randrange(3),
                    "invoice_count_obs": rng.randrange(5),
                    "invoice_count_30d": rng.choice([0, 0, 0, 1]),
                    "invoice_count_90d": rng.randrange(6),
                    "txn_count_30d": rng.randrange(8),
                    "net_revenue_30d": (
                        rng.uniform(0, 8) if step > 4 else rng.choice([None, nan, inf])
                    ),
                    "avg_days_between_invoices": rng.choice([None, rng.uniform(0, 8)]),
                    "return_ratio_obs": 0.1,
                    "churn_label": churned,
                    "revenue_pred_window": (
                        0.0 if churned else rng.choice([-5.0, 0.0, 12.5, 80.0, 300.1])
                    ),
                }
            )
    return rows


def score_runs(rng):
    """Generate mostly tied scores at irregular cutoffs. The latest cutoff has more customers than fit a target list."""
    rows = []
    for run_id, cutoff_days in enumerate(
        [(100, 150), (150, 171), (260,), (300, 330), (450,), (150, 450), (100,)]
    ):
        for day in cutoff_days:
            for customer_id in (
                rng.sample(range(-3, 800), 700)
                if day == 450
                else rng.sample(range(-3, 90), 70)
            ):
                row = {
                    "customer_id": customer_id,
                    "cutoff_date": START.date() + timedelta(day),
                    "run_id": run_id,
                    "scored_at": START + timedelta(500 + run_id),
                    "churn_prob": rng.choice(
                        [None, nan, -0.0, 0.0, 1.0, *[0.2, 0.5, 0.6, rng.random()] * 6]
                    ),
                    "spend_prob": rng.choice(
                        [None, 0.0, 1.0, *[0.5, 0.7, rng.random()] * 6]
                    ),
                    "pred_revenue_if_spend": rng.choice(
                        [None, inf, -4.0, *[10.0, 20.0, rng.uniform(0, 90)] * 9]
                    ),
                }
                rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def tree_nodes(rng, depth, cover=1000, node_index=0):
    """Generate an unbalanced tree with thresholds equal to feature values and features repeated along paths."""
    if depth == 0 or cover < 2 or rng.random() < 0.15:
        return [{"cover": cover, "leaf_value": rng.uniform(-0.5, 0.5)}]
    left_cover = rng.randrange(1, cover)
    left = tree_nodes(rng, depth - 1, left_cover, node_index + 1)
    right = tree_nodes(rng, depth - 1, cover - left_cover, node_index + 1 + len(left))
    split = {
        "feature": rng.choice(MODEL_FEATURES[:3] * 2 + MODEL_FEATURES[4:]),
        "threshold": float(rng.randrange(7)),
        "missing_left": rng.random() < 0.5,
        "left_child": node_index + 1,
        "right_child": node_index + 1 + len(left),
        "cover": cover,
    }
    return [split, *left, *right]


def saved_models(rng):
    def generate_inputs(**ranges):
        return [
            {
                "feature": name,
                **{key: rng.uniform(*bounds) for key, bounds in ranges.items()},
            }
            for name in MODEL_FEATURES
        ]

    linear_inputs = generate_inputs(
        fill_value=(0, 5), center=(0, 5), spread=(1, 4), weight=(-1, 1)
    )
    return [
        {"model_name": "churn", "intercept": 0.2, "inputs": generate_inputs()[::-1]},
        {"model_name": "spend", "intercept": -0.1, "inputs": linear_inputs},
        {
            "model_name": "revenue",
            "intercept": 0.6,
            "inputs": generate_inputs(fill_value=(0, 5)),
        },
    ]


def campaign_plans():
    plans = [
        ("500", "0.10", 10**12, 0.15, "0.70"),
        ("29.99", "0.10", 2000, 1.0, "0.33"),
        ("300", "1", 120, 0.2, "0.50"),
        ("300", "1", 120, 0.2, "0.50"),
        ("690", "1", 2000, 0.2, "0.50"),
        ("1", "1", 1, 0.0, "0"),
        ("0", "1", 5, 0.1, "1"),
        (None, None, None, None, None),
        ("-1", "1", 0, 0.1, "1"),
        ("5", "1", None, 0.1, "1"),
        ("5", "1", 5, nan, "1"),
        ("5", "1", 5, 0.1, "1.01"),
    ]
    columns = (
        "budget_eur",
        "cost_per_customer",
        "max_customers",
        "save_rate",
        "w_loss",
    )
    typed_plans = (
        [Decimal(value) if isinstance(value, str) else value for value in plan]
        for plan in plans
    )
    return [
        {"plan_id": i, **dict(zip(columns, plan))} for i, plan in enumerate(typed_plans)
    ]


def window_settings():
    valid = [(180, 14, 90, 30), (7, 0, 1, 3), (10, 40, 5, 60), (900, 0, 1, 1)]
    invalid = [(30, 0, 30, 0), (None, 0, 1, 1), (5, -1, 5, 5)]
    columns = ("observation_days", "gap_days", "prediction_days", "step_days")
    return [
        {"setting_id": i - 1, **dict(zip(columns, setting))}
        for i, setting in enumerate(valid + invalid)
    ]


def generate_table_rows(seed=7):
    rng = random.Random(seed)
    return {
        "invoice_lines": invoice_lines(rng),
        "invoice_exports": invoice_exports(rng),
        "customer_snapshots": customer_snapshots(rng),
        "score_runs": score_runs(rng),
        "saved_models": saved_models(rng),
        "saved_trees": [
            {
                "tree_id": i,
                "model_name": "churn" if i % 3 else "revenue",
                "nodes": tree_nodes(rng, 4),
            }
            for i in range(24)
        ],
        "campaign_plans": campaign_plans(),
        "window_settings": window_settings(),
        "outlet_exports": outlet_exports(rng),
    }


def write_rows(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
