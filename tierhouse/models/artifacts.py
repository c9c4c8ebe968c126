"""Keeping trained models and their evaluation reports in the warehouse."""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tierhouse.sources.filesystem import Folder, NewFolder
from tierhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A fit that reaches this many iterations is treated as a convergence failure.
MAX_ITERATIONS = 1_000


def require_convergence(model_name: str, iterations: int) -> None:
    """Raise ``ArithmeticError`` if training reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model_name} has not converged after {iterations} iterations"
        )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new version of the model ``name``, then mark it current. Older versions are kept."""
    model_dir = Folder(warehouse.spark, warehouse.location(name))
    version_dir = NewFolder(warehouse.spark, model_dir.path, "model")
    model.save(version_dir.path)
    model_dir.create(f"_saved/{time.time_ns()}.json", {"path": version_dir.path})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model version saved under ``name``."""
    latest = Folder(warehouse.spark, warehouse.location(name)).read_last(
        "_saved/*.json"
    )
    if latest is None:
        raise LookupError(f"No model has been saved as {name}")
    return PipelineModel.load(latest["path"])


def report_table_name(name: str) -> str:
    """Return the evaluation report table name for the model or prediction table ``name``."""
    return f"{name}_report"


def write_report(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write and log the single-row evaluation report for ``name``."""
    (report,) = warehouse.replace(report_table_name(name), metrics).collect()
    logger.info("%s on held-out data: %s", name, report.asDict())
