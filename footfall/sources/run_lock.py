"""Lease-based lock that prevents concurrent runs on a warehouse."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from footfall.sources.warehouse import Warehouse

LEASE_SECONDS = 120.0


class RunInProgressError(RuntimeError):
    """Another run holds the warehouse lock."""


@contextmanager
def exclusive_run(
    warehouse: Warehouse, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the warehouse lock for the duration of the block, or raise RunInProgressError if it is already held.

    Each run creates a numbered lock file in `_runs` and renews its lease with a heartbeat. The lock
    can be acquired once the previous file is marked as ended or has not been renewed for
    `lease_seconds`, so a killed run needs no manual cleanup.
    """
    fs = warehouse.files
    lock_dir = f"{warehouse.root}/_runs"
    last_run_id = fs.last_numbered(lock_dir)
    is_locked = (
        last_run_id > 0
        and not fs.exists(f"{lock_dir}/{last_run_id}.ended")
        and time.time() - fs.modified_at(f"{lock_dir}/{last_run_id}") < lease_seconds
    )
    lock_path = f"{lock_dir}/{last_run_id + 1}"
    if is_locked or not fs.create_once(lock_path):
        raise RunInProgressError(f"another run is writing to {warehouse.root}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            fs.write(lock_path)

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        fs.write(f"{lock_path}.ended")
