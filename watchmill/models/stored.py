"""Save and load fitted models."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from watchmill.sources import files


class StoredModel:
    """Base class for model dataclasses whose fields are all JSON-serializable."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(**json.loads(files.read_text(spark, path)))

    @classmethod
    def load_or_fit(
        cls, spark: SparkSession, path: str, fit_fn: Callable[[], Self]
    ) -> Self:
        """Load the model at `path`, fitting and saving it first if it does not exist."""
        if not files.exists(spark, path):
            fit_fn().save(spark, path)
        return cls.load(spark, path)
