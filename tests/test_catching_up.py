"""Runs that find many waiting files take them as one batch."""

import datetime as dt
import os

from runoff.operators import development as dev
from runoff.plans import reports, storage
from runoff.plans.history import source_key
from runoff.plans.merges import current_filings
from runoff.plans.triangle import Inputs, claim_events_of
from runoff.streaming.ledger import claim_ledger_refresh
from tests.test_incremental import _split_copy
from tests.test_ledger import plain_ledger, rows


def split_tables(spark, data_dir):
    """The small tables as they are, and a copy whose payments and filings lie in four files each."""
    source = os.path.join(data_dir, "sf0.001")
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2022, 6, 1), dt.datetime(2024, 6, 1)]
    return Inputs.read(spark, source), source, _split_copy(spark, source, cuts)


def test_ledger_takes_waiting_files_at_once(spark, data_dir):
    whole, _, folder = split_tables(spark, data_dir)
    assert rows(claim_ledger_refresh(spark, folder)) == rows(plain_ledger(whole))
    assert len(storage.snapshot_folders(spark, storage.state_path(spark, "ledgers", source_key(folder), "changes"))) == 1


def test_triangle_is_built_once_for_each_stream(spark, data_dir):
    _, source, folder = split_tables(spark, data_dir)
    now = "2025-07-01"
    assert rows(reports.streaming_triangle_refresh(spark, folder, now)) == rows(reports.claim_frequency_triangle_long(spark, source, now))
    assert len(storage.committed_versions(spark, f"streamed_triangle_{source_key(folder)}")) == 2


def test_cells_are_built_once(spark, data_dir):
    whole, _, folder = split_tables(spark, data_dir)
    assert rows(reports.streaming_first_payment_cells(spark, folder)) == rows(dev.incremental_cells(claim_events_of(whole)))
    store = storage.state_path(spark, "streams", f"first_payment_cells_{source_key(folder)}", "store")
    assert len(storage.list_folders(spark, os.path.join(store, "cells", "all"))) == 1


def test_filings_are_rewritten_once(spark, data_dir):
    whole, _, folder = split_tables(spark, data_dir)
    assert rows(reports.streaming_enrollment_upsert(spark, folder)) == rows(current_filings(whole.enrollment_reports))
    assert len(storage.committed_versions(spark, f"streamed_enrollment_filings_{source_key(folder)}")) == 1
