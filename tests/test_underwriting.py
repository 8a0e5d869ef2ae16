"""Stop-loss recoveries worked by hand, and renewal rates against a plain version. All made-up rows are for the tests."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from runoff.plans import reports, underwriting
from runoff.plans.segments import policy_month_experience
from tests.fixtures import frames, golden_rows

D = dt.date


def test_stop_loss(spark, tmp_path):
    rows = golden_rows()
    one = rows["policies"][0]
    # Starts on a leap day, so the second year starts on February 28; policy 2 has no term.
    rows["policies"] = [(1, *one[1:3], D(2020, 2, 29), 24, *one[5:]), (2, *one[1:3], D(2020, 2, 29), None, *one[5:])]
    spec = [  # claim, incurred, participant, policy, payments of (day, amount)
        (1, D(2021, 2, 27), 7, 1, [(D(2021, 3, 1), 3000), (D(2021, 5, 1), 2500), (D(2021, 6, 1), -100)]),
        (2, D(2021, 2, 28), 7, 1, [(D(2023, 1, 5), 6000), (D(2023, 1, 6), -900)]),
        (3, D(2020, 2, 28), 7, 1, [(D(2021, 3, 1), 9000)]),
        (4, D(2022, 2, 27), 7, 1, [(D(2022, 3, 1), 9), (None, 9000)]),
        (5, D(2022, 2, 28), 7, 1, [(D(2022, 3, 1), 9000)]),
        (6, D(2020, 3, 1), None, 1, [(D(2020, 3, 1), 9000)]),
        (7, D(2020, 3, 1), 8, 2, [(D(2020, 3, 1), 9000)]),
        (8, D(2020, 3, 1), 9, 1, [(D(2020, 3, 1), 5000)]),
    ]
    at, rows["submissions"], rows["claims"], rows["payment_requests"] = dt.datetime(2020, 1, 1), [], [], []
    for claim, incurred, member, policy, paid in spec:
        rows["submissions"].append((claim, member, policy, at, "EDI"))
        rows["claims"].append((claim, incurred, "MEDICAL", "PRV", [], None))
        for n, (day, amount) in enumerate(paid):
            rows["payment_requests"].append((claim * 10 + n, claim, policy, day, Decimal(amount), "PAID", at))
    rows["payment_requests"].append(rows["payment_requests"][0])  # sent twice
    for name, df in frames(spark, rows).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(row) for row in underwriting.stop_loss_recoveries(spark, str(tmp_path)).collect()}
    assert got == {
        (1, 7, 1, Decimal("5400.00"), D(2021, 5, 1), Decimal("400.00")),
        (1, 7, 2, Decimal("5109.00"), D(2023, 1, 5), Decimal("109.00")),
    }


@pytest.mark.parametrize("as_of", [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1, 1)])
def test_renewal_rates(spark, data_dir, as_of):
    folder = os.path.join(data_dir, "odd")

    def table(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").collect()

    def number(day):
        return day.year * 12 + day.month

    factors = {row.lag: row.factor for row in reports.development_factors(spark, folder, as_of).collect()}
    first = {}
    for row in table("payment_requests"):
        if row.check_date:
            first[row.submission_id] = min(row.check_date, first.get(row.submission_id, row.check_date))
    policy_of = {row.submission_id: row.policy_id for row in table("submissions")}
    paid = defaultdict(list)
    for row in table("claims"):
        if row.incurred_date and row.claim_id in first and row.claim_id in policy_of:
            paid[policy_of[row.claim_id], number(row.incurred_date)].append(number(first[row.claim_id]))
    sums = {row.policy_id: [0, 0.0] for row in table("policies")}
    for row in policy_month_experience(spark, folder).where("members > 0").collect():
        month = number(row.month)
        ended = [k for k in range(1, 29) if dt.datetime((month + k - 1) // 12, (month + k - 1) % 12 + 1, 1) < as_of]
        if ended and row.policy_id in sums:
            rest = math.prod(factors[k] or 1.0 for k in range(ended[-1], 28))
            sums[row.policy_id][0] += sum(check < month + ended[-1] for check in paid[row.policy_id, month])
            sums[row.policy_id][1] += row.members / rest
    book = sum(c for c, _ in sums.values()) / sum(e for _, e in sums.values()) * 1000
    got = underwriting.policy_renewal_rates(spark, folder, as_of, full=40).collect()
    assert len(got) == len(sums) and any(row.claims for row in got)
    for row in got:
        claims, exposure = sums[row.policy_id]
        own, weight = claims / exposure * 1000 if exposure else None, min(1, math.sqrt(claims / 40))
        rate = book if own is None else weight * own + (1 - weight) * book
        assert tuple(row)[1:] == (claims, *(None if v is None else pytest.approx(v) for v in (exposure, own, book, weight, rate)))
