"""Run Python code of this package on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcare.session import ensure_importable


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package at hand in the tasks."""
    ensure_importable(rows.sparkSession)
    return rows.mapInArrow(function, schema)
