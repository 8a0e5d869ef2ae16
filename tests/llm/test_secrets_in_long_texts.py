"""Secrets in texts with very many of them, all made up for the test."""

import hashlib
import time

from runoff.llm.secret_owners import find_secrets


def test_time_grows_with_the_text():
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() + " q7Rz2mXc9VbT4nKs8LpW" for i in range(60_000))
    start = time.monotonic()
    found = find_secrets(text)
    assert len(found) == 120_000 and time.monotonic() - start < 30
