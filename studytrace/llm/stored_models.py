"""Save and load fitted models so they can be trained on one corpus and applied to others."""

import io
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from studytrace.sources.outputs import find_latest_run, publish

Model = TypeVar("Model", bound=tuple)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a named tuple of arrays and bytes, superseding any model of that type in ``folder``."""
    fields = {name: [_serialise(value)] for name, value in model._asdict().items()}
    with publish(spark, folder) as run:
        run.write_table(type(model).__name__, spark.createDataFrame(pa.table(fields)))


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the latest model of type ``model_class`` that ``save_model`` wrote to ``folder``."""
    run = find_latest_run(spark, folder, having=model_class.__name__)
    if not run:
        raise FileNotFoundError(f"{folder} holds no {model_class.__name__}.")
    row = run.read_table(model_class.__name__).first()
    return model_class._make(
        bytes(row[name]) if annotation is bytes else np.load(io.BytesIO(row[name]))
        for name, annotation in model_class.__annotations__.items()
    )


def _serialise(value: bytes | np.ndarray) -> bytes:
    if isinstance(value, bytes):
        return value
    buffer = io.BytesIO()
    np.save(buffer, value)
    return buffer.getvalue()
