"""Store maintenance that a long-running sync performs between batches.

Tables allow a single writer, and both replication and sealing write to the store. Running them
inside the sync avoids pausing it: the replica is updated after every batch, and the ledger retains
the content of recent runs only, however long the sync runs.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.plans import maintenance, seals
from bidtrail.plans.replicate import replicate
from bidtrail.plans.run_log import RUN_LOG
from bidtrail.sources.database import Database
from bidtrail.sources.store import Store

# Sealing scans the receipts and lots, so it runs this many times per open period, not every batch.
SEALS_PER_PERIOD = 4
_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class MaintenancePolicy:
    """Replicate every change to ``replica`` and seal runs older than ``open_for``.

    Both are disabled by default.
    """

    replica: Database | None = None
    open_for: timedelta | None = None

    def __post_init__(self):
        if self.open_for is not None and self.open_for < SEALS_PER_PERIOD * _SECOND:
            raise ValueError(
                f"runs must stay open for {SEALS_PER_PERIOD} seconds at least"
            )

    def after_sync(self, store: Store, pages: DataFrame) -> None:
        """Run any maintenance due after the pages are synced. This is idempotent.

        Database errors propagate, so a batch is complete only once it has been replicated.
        """
        if self.replica is not None:
            replicate(store, self.replica)
        if (
            self.open_for is not None
            and (watermark := get_crawl_watermark(pages)) is not None
        ):
            _seal_before(store, get_seal_cutoff(watermark, self.open_for))


def get_crawl_watermark(pages: DataFrame) -> datetime | None:
    """Return the latest event time in the pages, or None if there are no pages.

    Using event time instead of wall-clock time keeps runs open while a backlog is processed.
    Sealing is irreversible, so each page uses the earlier of ``fetched_at`` and ``landed_at``: a
    single clock running ahead cannot seal runs prematurely.
    """
    return pages.agg(F.max(F.least("fetched_at", "landed_at"))).first()[0]


def get_seal_cutoff(watermark: datetime, open_for: timedelta) -> datetime:
    """Return the cutoff for sealing runs: ``watermark - open_for``, floored to the seal interval."""
    cutoff = watermark - open_for
    return cutoff - (cutoff - _EPOCH) % (open_for / SEALS_PER_PERIOD)


def _seal_before(store: Store, cutoff: datetime) -> None:
    """Seal runs before ``cutoff``, saving it last so an interrupted seal is retried with the batch."""
    run_log = store.table(RUN_LOG)
    cutoff_seconds = (cutoff - _EPOCH) // _SECOND
    last_cutoff_seconds = run_log.marks.get("sealed_before")
    if last_cutoff_seconds is None or cutoff_seconds > last_cutoff_seconds:
        maintenance.seal_runs(store, seals.last_run_before(store, cutoff))
        run_log.mark(sealed_before=cutoff_seconds)
