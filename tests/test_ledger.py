"""The streamed ledger and its cells against batch jobs, with rows arriving in any order."""

import os
import shutil

from pyspark.sql import functions as F

from runoff.operators import development as dev
from runoff.plans import storage
from runoff.plans.triangle import Inputs, claim_events_of, first_payments_of
from runoff.sources.schemas import SCHEMAS
from runoff.streaming.jobs import stream_table
from runoff.streaming.ledger import Ledger, claim_ledger_refresh

TABLES = ("submissions", "claims", "payment_requests")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def plain_ledger(i: Inputs):
    paid = i.payment_requests.where("check_date IS NOT NULL").distinct().groupBy("submission_id").agg(F.sum("amount").alias("paid"))
    first = first_payments_of(i).select("submission_id", F.col("check_date").alias("first_check_date"), "weight")
    claims = i.claims.select(F.col("claim_id").alias("submission_id"), "incurred_date")
    joined = i.submissions.join(claims, "submission_id", "left").join(first, "submission_id", "left").join(paid, "submission_id", "left")
    amount = F.coalesce("paid", F.lit(0)).cast("decimal(22,2)")
    return joined.select("submission_id", "policy_id", "participant_id", "incurred_date", "first_check_date", "weight", amount)


def test_whole_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    want = rows(plain_ledger(Inputs.read(spark, folder)))
    assert rows(claim_ledger_refresh(spark, folder)) == want
    # Nothing new has come.
    assert rows(claim_ledger_refresh(spark, folder)) == want


def test_any_order_with_corrections(spark, data_dir, tmp_path):
    """Payments come before their submissions, and some submissions and claims come again with other values."""
    i = Inputs.read(spark, os.path.join(data_dir, "sf0.001"))
    part = lambda name, key, n: getattr(i, name).where(F.pmod(F.hash(key), F.lit(3)) == n)
    wrong_claims = part("claims", "claim_id", 0).withColumn("incurred_date", F.add_months("incurred_date", 2))
    wrong_submissions = part("submissions", "submission_id", 1).withColumn("policy_id", F.lit(5).cast("long"))
    arrivals = [
        {"payment_requests": part("payment_requests", "payment_id", 0), "claims": wrong_claims},
        {"submissions": wrong_submissions, "payment_requests": part("payment_requests", "payment_id", 2), "claims": part("claims", "claim_id", 2)},
        {"submissions": i.submissions, "claims": part("claims", "claim_id", 0)},
        {"payment_requests": part("payment_requests", "payment_id", 1), "claims": part("claims", "claim_id", 1)},
    ]
    for name in TABLES:
        (tmp_path / name).mkdir()
    ledger, so_far = Ledger(spark, str(tmp_path / "ledger")), {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLES}
    for n, arrived in enumerate(arrivals):
        for name, new in arrived.items():
            new.coalesce(1).write.parquet(str(tmp_path / f"new-{name}-{n}"))
            (file,) = (tmp_path / f"new-{name}-{n}").glob("part-*.parquet")
            shutil.copy(file, tmp_path / name / f"{n}.parquet")
            new, key = spark.read.parquet(str(file)), new.columns[0]
            earlier = so_far[name] if name == "payment_requests" else so_far[name].join(new, key, "left_anti")
            so_far[name] = earlier.unionByName(new)
        ledger.refresh(*(stream_table(spark, str(tmp_path), name) for name in TABLES))
        now = i.replace(**so_far)
        assert rows(ledger.cells()) == rows(dev.incremental_cells(claim_events_of(now)))
        assert rows(ledger.rows()) == rows(plain_ledger(now))

    # A batch that ran before a stop and runs again changes nothing.
    number = max(storage.snapshot_folders(spark, ledger.changes))
    changes, cells = spark.read.parquet(storage.snapshot_folders(spark, ledger.changes)[number]), rows(ledger.cells())
    storage.write_snapshot(changes, ledger.changes, number)
    assert rows(ledger.cells()) == cells and rows(ledger.rows()) == rows(plain_ledger(i))
