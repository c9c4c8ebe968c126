"""Execute load steps with a durable run log, and resume interrupted loads."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from tierhouse.session import run_concurrently
from tierhouse.sources.filesystem import Folder
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "etl.run_log"
SUCCEEDED, FAILED = "succeeded", "failed"
RUN_TOTAL_TARGET = "total"

_LOG_SCHEMA = """
    run_id string, step_no int, target string, status string, rows_read bigint, rows_loaded bigint,
    rows_rejected bigint, rows_changed bigint, seconds double, error string, table_version bigint,
    ended_at timestamp_ntz
"""


@dataclass(frozen=True)
class StepCounts:
    """Row counts for a step. ``rows_loaded`` includes ``rows_changed``."""

    rows_loaded: int
    rows_rejected: int = 0
    rows_changed: int = 0


@dataclass(frozen=True)
class Step:
    """A unit of work that writes one target."""

    target: str
    run: Callable[[], StepCounts]


# A group of independent steps that run concurrently.
Stage = Sequence[Step]


class StepFailed(RuntimeError):
    """Raised when a load step fails. Rerun the load with ``run_id`` to resume it."""

    def __init__(self, run_id: str, target: str, error: Exception):
        super().__init__(f"Run {run_id} failed at {target}: {error}")
        self.run_id = run_id
        self.target = target


class Run:
    """A single warehouse load. Pass the id of an unfinished run to resume it."""

    def __init__(
        self, warehouse: Warehouse, run_id: str | None = None, workers: int = 4
    ):
        self.warehouse = warehouse
        self.run_id = run_id or f"{_utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._workers = workers
        self._folder = Folder(
            warehouse.spark, f"{warehouse.location(RUN_LOG)}/{self.run_id}"
        )

    def execute(self, stages: Sequence[Stage], once: bool = False) -> DataFrame:
        """Run the stages in order and return one log row per step.

        A step already completed by this run is skipped, unless its table has since been replaced
        or an earlier stage had to be rerun. With ``once``, completed steps are always skipped.
        """
        start_time = time.perf_counter()
        step_numbers = {
            step.target: n
            for n, step in enumerate((s for stage in stages for s in stage), start=1)
        }
        finished_targets = self._finished_targets(once)
        for stage in stages:
            pending_steps = [
                step for step in stage if step.target not in finished_targets
            ]
            if pending_steps and not once:
                finished_targets = set()
            run_concurrently(
                self.warehouse.spark,
                lambda step: self._run_step(step, step_numbers[step.target]),
                pending_steps,
                self._workers,
            )
        self._record(RUN_TOTAL_TARGET, SUCCEEDED, start_time)

        latest_log_files = {
            entry["target"]: entry["file"] for entry in self._successes()
        }
        return self._read(*(latest_log_files[target] for target in step_numbers))

    def history(self) -> DataFrame:
        """Return this run's full log, including failed attempts and a total row per completed attempt."""
        return self._read("")

    def _run_step(self, step: Step, step_no: int) -> None:
        start_time = time.perf_counter()
        try:
            with scratch_scope():
                counts = step.run()
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self._record(
                step.target, FAILED, start_time, step_no=step_no, error=message
            )
            raise StepFailed(self.run_id, step.target, error) from error
        self._record(
            step.target,
            SUCCEEDED,
            start_time,
            step_no=step_no,
            rows_read=counts.rows_loaded + counts.rows_rejected,
            **asdict(counts),
            table_version=self._version_of(step.target),
        )

    def _version_of(self, target: str) -> int | None:
        snapshot = self.warehouse.latest(target)
        return snapshot.version if snapshot else None

    def _successes(self) -> list[dict[str, Any]]:
        return [
            entry
            for entry in self._folder.read_all("*.json")
            if entry["status"] == SUCCEEDED
        ]

    def _finished_targets(self, once: bool) -> set[str]:
        return {
            entry["target"]
            for entry in self._successes()
            if entry.get("table_version") is not None
            and (once or entry["table_version"] == self._version_of(entry["target"]))
        }

    def _record(
        self, target: str, status: str, start_time: float, **details: Any
    ) -> None:
        elapsed = time.perf_counter() - start_time
        level = logging.ERROR if status == FAILED else logging.INFO
        logger.log(
            level, "%s %s after %.1f seconds %s", target, status, elapsed, details or ""
        )
        file_name = f"{time.time_ns()}-{target}.json"
        entry = {
            "run_id": self.run_id,
            "target": target,
            "status": status,
            "seconds": elapsed,
        }
        entry |= {"ended_at": _utc_now().isoformat(), "file": file_name}
        self._folder.create(file_name, entry | details)

    def _read(self, *file_names: str) -> DataFrame:
        paths = [f"{self._folder.path}/{file_name}" for file_name in file_names]
        return self.warehouse.spark.read.schema(_LOG_SCHEMA).json(paths)


def run_log(warehouse: Warehouse) -> DataFrame:
    """Return the log rows for all of a warehouse's runs."""
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(
        f"{warehouse.location(RUN_LOG)}/*"
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
