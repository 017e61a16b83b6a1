"""A versioned registry of trained models, each stored with the settings that define its label and predictors."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from loantide.errors import LoantideError, ModelMismatchError
from loantide.operators.forest import Model, load_pipeline
from loantide.sources.filesystem import Location
from loantide.sources.ledger import LedgerEntry, Ledger

# The settings that define a model's label and predictors, as JSON-compatible values keyed by name.
Definition = Mapping[str, Any]


class ModelVersion:
    """A registered model version. Loading it requires the definition that it was trained with.

    Attributes:
        number: The 1-based version number, assigned in order of creation.
        predictors: The input columns, in the order the model expects.
        training: Training metadata, such as the row count.
    """

    def __init__(self, entry: LedgerEntry) -> None:
        self.number = entry.number
        self._folder = entry.folder
        self.definition: Definition = entry.record["definition"]
        self.predictors: list[str] = entry.record["predictors"]
        self.training: dict[str, Any] = entry.record["training"]
        self.trained_at: str = entry.record["entered_at"]

    def load(self, definition: Definition) -> Model:
        """Load and cache the model. Raises :class:`ModelMismatchError` if ``definition`` does not match."""
        self.require(definition)
        return self._model

    def require(self, definition: Definition) -> None:
        """Raise unless the model was trained with ``definition``, listing both values of each mismatched setting."""
        if mismatches := diff_settings(self.definition, definition):
            reasons = (
                f"{name} was {self.definition.get(name)!r}, not {definition.get(name)!r}"
                for name in mismatches
            )
            raise ModelMismatchError(
                f"model {self.number} was trained under other settings: {'; '.join(reasons)}"
            )

    def nodes(self) -> DataFrame:
        """Read the nodes of all trees in the forest, in MLlib's storage format."""
        return self._folder.spark.read.parquet(self._folder.path + "/stages/1_*/data")

    @cached_property
    def _model(self) -> Model:
        return load_pipeline(self._folder.spark, self._folder.path)


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only registry of all models trained for one use case. A failed save creates no version."""

    location: Location

    def register(
        self,
        model: Model,
        definition: Definition,
        predictors: Sequence[str],
        **training: Any,
    ) -> ModelVersion:
        """Save ``model`` as the next version, making it the active version for its definition."""
        record = {
            "definition": dict(definition),
            "predictors": list(predictors),
            "training": training,
        }
        return ModelVersion(
            Ledger(self.location).append(lambda folder: model.save(folder.path), record)
        )

    def in_use(self, definition: Definition) -> ModelVersion | None:
        """Return the latest version trained with exactly this definition, or ``None`` if there is none."""
        versions = map(ModelVersion, Ledger(self.location).newest_first())
        return next(
            (
                version
                for version in versions
                if not diff_settings(version.definition, definition)
            ),
            None,
        )

    def version(self, number: int) -> ModelVersion:
        if entry := Ledger(self.location).entry(number):
            return ModelVersion(entry)
        raise LoantideError(f"{self.location.path} holds no model {number}")

    def listing(self, definition: Definition) -> DataFrame:
        """Return one row per version, newest first. ``differs_in`` lists settings that differ from ``definition``."""
        rows = [
            (
                model.number,
                model.trained_at,
                diff_settings(model.definition, definition),
                json.dumps(model.training),
            )
            for model in map(ModelVersion, Ledger(self.location).newest_first())
        ]
        schema = (
            "version int, trained_at string, differs_in array<string>, training string"
        )
        return self.location.spark.createDataFrame(rows, schema)


def diff_settings(left: Definition, right: Definition) -> list[str]:
    """Return the sorted names of settings that differ in value or appear in only one definition."""
    return sorted(
        key
        for key in {*left, *right}
        if key not in left or key not in right or left[key] != right[key]
    )
