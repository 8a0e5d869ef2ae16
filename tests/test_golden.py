from decimal import Decimal

from runoff.plans.triangle import claim_frequency_triangle
from tests.fixtures import GOLDEN, GOLDEN_AS_OF, golden_rows, inputs_of


def _expected():
    out = []
    for label, lives, cells in GOLDEN:
        values = [Decimal(c) if c is not None else None for c in cells] + [None] * 23
        out.append((label, lives, *values))
    return out


def test_golden_triangle(spark):
    df = claim_frequency_triangle(inputs_of(spark, golden_rows()), GOLDEN_AS_OF)
    assert df.columns == ["incurred_month", "lives"] + [f"dev_{k}" for k in range(1, 29)]
    got = [tuple(r) for r in df.collect()]
    assert got == _expected()
