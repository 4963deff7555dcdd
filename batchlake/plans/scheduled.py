"""The scheduled synthetic load: bind a run id, environment and seed, load with retries.

A scheduler calls ``scheduled_synthetic_load`` with its run id. The run id names
the batch: a blank one becomes a fresh UUID, an unsafe one is rejected before any
write. The synthetic batch for the enabled manifest feeds is generated from the
seed (the same seed and run id always give the same rows) and loaded with the
replay-safe batch load, so a retry after a failed attempt loads the batch at most
once and audits it once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from batchlake.operators import synth
from batchlake.plans.ingest import (
    Attempt,
    Clock,
    ingest_batch,
    resolve_batch_id,
    resolve_environment,
    run_with_retries,
    utc_now,
)
from batchlake.sources.store import Store

DEFAULT_SEED = 42
RETRIES = 2
RETRY_DELAY_SECONDS = 60.0
TIMEOUT_SECONDS = 12 * 3600.0


def scheduled_synthetic_load(
    sources: DataFrame,
    manifest: DataFrame,
    store: Store,
    run_id: str | None,
    environment: str | None = None,
    seed: int = DEFAULT_SEED,
    scale: int = 1,
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
    timeout_seconds: float = TIMEOUT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
    clock: Clock = utc_now,
) -> tuple[DataFrame | None, list[Attempt], str]:
    """Generate and load one synthetic batch under ``run_id``, retrying failed attempts.

    Returns (run row of the successful attempt or None, attempts, batch id).
    """
    batch_id = resolve_batch_id(run_id)
    env = resolve_environment(environment)
    seed = int(seed)
    started: list[dt.datetime] = []

    def attempt() -> DataFrame:
        start = clock()
        started.append(start)
        feeds = synth.synthetic_feeds(sources, manifest, seed, batch_id, start, scale)
        return ingest_batch(feeds, manifest, store, batch_id, env, start, clock=clock)

    result, attempts = run_with_retries(attempt, retries, delay_seconds, timeout_seconds,
                                        sleep, clock)
    return result, attempts, batch_id
