"""File-based leases that allow at most one writer per table, across processes and machines."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from citytide.storage import Folder, ManagedPath

log = logging.getLogger(__name__)

LEASE_SETTING = "spark.citytide.lease.seconds"
DEFAULT_LEASE_S = 60


class TableLockedError(RuntimeError):
    """Raised when another run holds the table's write lease."""


@contextmanager
def lease(folder: Folder) -> Iterator[None]:
    """Hold an exclusive lease on ``folder``, or raise :class:`TableLockedError`.

    The lease is a marker file renewed by a heartbeat thread. If the holder is killed, the lease
    expires on its own, and a new writer waits just long enough for that to happen.
    """
    ttl_seconds = float(folder.spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_S)))
    lease_file = _acquire_lease(folder, ttl_seconds)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(ttl_seconds / 6):
            try:
                folder.mark(lease_file.name)
            except Exception:
                log.exception("could not renew the claim on %s", folder.path)

    heartbeat_thread = threading.Thread(
        target=renew_lease, name="citytide-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()


def _acquire_lease(folder: Folder, ttl_seconds: float) -> ManagedPath:
    """Write a lease file, then check for other active leases. Two writers may both back off, but never both proceed."""
    deadline = time.monotonic() + 1.5 * ttl_seconds
    while True:
        lease_file = folder.new_entry("writer")
        folder.mark(lease_file.name)
        modified_times = folder.modified()
        now = modified_times.pop(lease_file.name)
        if all(
            now - renewed_at > ttl_seconds for renewed_at in modified_times.values()
        ):
            return lease_file
        lease_file.remove()
        if time.monotonic() > deadline:
            raise TableLockedError(f"another run holds {folder.path}")
        time.sleep(random.uniform(0, ttl_seconds / 20))
