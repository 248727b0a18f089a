"""Operators over request logs: retries, final outcomes, backoff.

A logical request is identified by its key columns (run, day or lead, page);
each attempt of it is one log row. The outcome of a request is its last
attempt. These operators take the key columns as arguments so they apply to
any endpoint's log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The retry policy of the ingest client: statuses that are retried, the
# attempt cap, and the exponential backoff schedule (base, cap) in seconds.
RETRYABLE_STATUSES = (429,)
SERVER_ERROR_FROM = 500
MAX_ATTEMPTS = 7
BACKOFF_BASE_S = 0.5
BACKOFF_CAP_S = 16.0


def final_attempts(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ("attempt", "response_id")) -> DataFrame:
    """One row per request key: the attempt that is greatest in ``order``.

    Implemented as ``max_by`` in a hash aggregate, so partial results are
    combined map-side and a key never needs all its rows in one place.
    """
    payload = [c for c in log.columns if c not in keys]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_last"))
        .select(*keys, "_last.*")
    )


def is_retryable(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*RETRYABLE_STATUSES) | (s >= SERVER_ERROR_FROM)


def nominal_backoff(attempts: Column | str) -> Column:
    """Seconds slept before the retries of ``attempts`` attempts, jitter ignored.

    Retry k sleeps ``min(base * 2^(k-1), cap)``; summed in closed form: the
    doubling part up to the cap, then the capped part.
    """
    a = F.col(attempts) if isinstance(attempts, str) else attempts
    retries = F.greatest(a - 1, F.lit(0)).cast("double")
    # Number of retries whose sleep is still below the cap.
    doubling = 0
    while BACKOFF_BASE_S * 2 ** doubling < BACKOFF_CAP_S:
        doubling += 1
    below = F.least(retries, F.lit(float(doubling)))
    return BACKOFF_BASE_S * (F.pow(F.lit(2.0), below) - 1) + BACKOFF_CAP_S * F.greatest(
        retries - doubling, F.lit(0.0)
    )


def is_final_failure(status: Column | str, attempt: Column | str) -> Column:
    """A row that ends its request for good: a non-retryable error or the last allowed attempt."""
    s = F.col(status) if isinstance(status, str) else status
    a = F.col(attempt) if isinstance(attempt, str) else attempt
    retry = is_retryable(s)
    return ((s != 200) & ~retry) | (retry & (a >= MAX_ATTEMPTS))
