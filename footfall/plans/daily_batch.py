"""The daily job: load the export, rebuild every table, then run the checks.

Each step is a single commit that also records the step's completion. A run resumes an unfinished
run of the same export if there is one; otherwise it starts from the beginning.
"""

import logging

from pyspark.sql import SparkSession

from footfall.ingest.loading import REJECTED_LINES, load_export
from footfall.ingest.parsing import parse_export
from footfall.plans.build import (
    publish_check_reports,
    publish_dimensions,
    publish_fact,
    publish_staging,
)
from footfall.runtime.scratch import scratch_scope
from footfall.sources.export import ExportRejectedError, export_fingerprint
from footfall.sources.run_lock import exclusive_run
from footfall.sources.warehouse import Snapshot, Transaction, Warehouse

_STEPS_AFTER_LOAD = {
    "staging": publish_staging,
    "dimensions": publish_dimensions,
    "fact": publish_fact,
    "checks": publish_check_reports,
}
STEPS = ("load", *_STEPS_AFTER_LOAD)

_PROGRESS_KEY = "daily_batch"
_log = logging.getLogger(__name__)


def run_daily_batch(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    strict: bool = False,
    stop_after: str = STEPS[-1],
) -> Snapshot:
    """Run the steps up to and including `stop_after`, and return the resulting snapshot.

    An invalid header aborts the run before anything changes. Malformed lines are quarantined, and abort
    it only in `strict` mode. A failed step stops all later steps. Checks run last: they report on
    the fact table and never block its publication.
    """
    warehouse = Warehouse(spark, output_dir)
    with exclusive_run(warehouse):
        run_params = {"export": export_fingerprint(spark, export_dir), "strict": strict}
        for step in STEPS[
            _count_completed_steps(warehouse.snapshot(), run_params) : STEPS.index(
                stop_after
            )
            + 1
        ]:
            _log.info("running step %s in %s", step, warehouse.root)
            if step == "load":
                _run_load_step(warehouse, export_dir, run_params)
            else:
                _run_build_step(warehouse, step, run_params)
        return warehouse.snapshot()


def _run_load_step(warehouse: Warehouse, export_dir: str, run_params: dict) -> None:
    """Load the export. A rejected load still commits its quarantined lines, but is not marked as completed."""
    with scratch_scope(), warehouse.transaction() as transaction:
        loaded = load_export(
            transaction, parse_export(warehouse.spark, export_dir), run_params["strict"]
        )
        if loaded:
            _mark_step_completed(transaction, "load", run_params)
    if not loaded:
        raise ExportRejectedError(
            f"{export_dir} has bad lines; see the table {REJECTED_LINES}"
        )


def _run_build_step(warehouse: Warehouse, step: str, run_params: dict) -> None:
    with scratch_scope(), warehouse.transaction() as transaction:
        _STEPS_AFTER_LOAD[step](transaction)
        _mark_step_completed(transaction, step, run_params)


def _mark_step_completed(transaction: Transaction, step: str, run_params: dict) -> None:
    transaction.notes[_PROGRESS_KEY] = {
        "run": run_params,
        "step": step,
        "version": transaction.version,
    }


def _count_completed_steps(snapshot: Snapshot, run_params: dict) -> int:
    """Return the number of steps to skip: zero unless the same run is unfinished and nothing was committed since."""
    progress = snapshot.notes.get(_PROGRESS_KEY)
    if not progress or (progress["run"], progress["version"]) != (
        run_params,
        snapshot.version,
    ):
        return 0
    return 0 if progress["step"] == STEPS[-1] else STEPS.index(progress["step"]) + 1
