"""Small hand-made input tables with hand-worked expected triangles.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from runoff.plans.triangle import Inputs
from runoff.sources.schemas import SCHEMAS

D = dt.date


def _policies(rows):
    return [(pid, f"GRP-{pid}", "Group", eff, months, "P", "NY", "ACTIVE", dt.datetime(2020, 1, 1)) for pid, eff, months in rows]


def golden_rows():
    policies = _policies(
        [
            (1, D(2020, 1, 1), 12),
            (2, D(2020, 1, 15), 12),
            (3, D(2020, 2, 1), 2),
            (4, D(2020, 4, 1), None),
        ]
    )
    t = dt.datetime(2020, 1, 1)
    reports = [
        (1, 1, 2020, 1, 40, 30, 20, 10, t),
        (2, 1, 2020, 2, 50, 30, 20, 10, t),
        (3, 1, 0, 0, 999, 0, 0, 0, t),
        (4, 2, 2020, 1, 20, 10, 10, 10, t),
        (5, 3, 2020, 2, 100, 50, 30, 20, t),
        (6, 3, 2020, 3, None, 50, 30, 20, t),
        (7, 3, 2020, 4, 40, 30, 20, 10, t),
        (8, 4, 2020, 4, 1, 0, 0, 0, t),
    ]
    claims_spec = [
        (101, D(2020, 1, 10), 1, [(1, D(2020, 1, 20)), (2, D(2020, 3, 5))]),
        (102, D(2020, 1, 31), 2, [(3, None), (4, D(2020, 3, 1))]),
        (103, D(2020, 1, 5), 1, [(5, D(2020, 3, 31)), (6, D(2020, 3, 31))]),
        (104, D(2020, 2, 10), 3, [(7, D(2020, 1, 15))]),
        (105, D(2020, 2, 29), 1, [(8, D(2020, 3, 1))]),
        (106, D(2020, 3, 3), 1, [(9, D(2020, 3, 20))]),
        (107, D(2020, 4, 2), 4, [(10, D(2020, 5, 2))]),
        (108, D(2020, 5, 1), 1, [(11, D(2022, 9, 1))]),
        (109, None, 1, [(12, D(2020, 2, 1))]),
        (110, D(2020, 1, 12), 1, [(13, None)]),
    ]
    submissions, claims, payments = [], [], []
    for cid, incurred, pid, pays in claims_spec:
        submissions.append((cid, cid, pid, dt.datetime(2020, 1, 1), "EDI"))
        claims.append((cid, incurred, "MEDICAL", "PRV", [], None))
        for pay_id, check in pays:
            payments.append((pay_id, cid, pid, check, Decimal("10.00"), "PAID", dt.datetime(2020, 1, 1) + dt.timedelta(days=pay_id)))
    return {
        "policies": policies,
        "enrollment_reports": reports,
        "submissions": submissions,
        "claims": claims,
        "payment_requests": payments,
    }


def frames(spark: SparkSession, rows: dict) -> dict:
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def inputs_of(spark: SparkSession, rows: dict) -> Inputs:
    return Inputs(**frames(spark, rows))


GOLDEN_AS_OF = dt.datetime(2020, 6, 15)

# incurred_month, lives, dev_1 .. dev_5; dev_6 .. dev_28 are null.
GOLDEN = [
    ("01/01/2020", 1960, ["0.51", "0.51", "1.53", "1.53", "1.53"]),
    ("02/01/2020", 300, ["0.00", "6.67", "6.67", "6.67", None]),
    ("03/01/2020", None, ["1.00", "1.00", "1.00", None, None]),
    ("04/01/2020", 100, ["0.00", "10.00", None, None, None]),
]
