"""Model persistence and registry."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import astuple, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.sql import literal_list
from visitcast.model import MAX_TERMS, Model, Term
from visitcast.sources import schemas
from visitcast.sources.files import Journal
from visitcast.sources.stored import PartitionedTable
from visitcast.sources.tables import collect_at_most, create_local_df

CURRENT_ALIAS = "current"


class ModelUnavailableError(LookupError):
    """Raised when a requested model has not been saved."""


def load_models(terms_df: DataFrame, names: Sequence[str] | None = None) -> list[Model]:
    """Load the named models from a terms table in the given order. Defaults to all models, sorted by name."""
    if names is not None:
        terms_df = terms_df.where(
            f"model_name IN ({literal_list(names)})" if names else "false"
        )
    selected_df = terms_df.selectExpr(
        "model_name", *(field.name for field in fields(Term))
    )
    terms_by_model: dict[str, list[Term]] = {}
    for name, *term_values in collect_at_most(selected_df, MAX_TERMS, "model terms"):
        terms_by_model.setdefault(name, []).append(Term(*term_values))
    if missing := sorted(set(names or ()) - set(terms_by_model)):
        raise ModelUnavailableError(f"no model is stored under the names {missing}")
    # Sort terms so the floating-point sum is deterministic regardless of table layout.
    return [
        Model(
            name, tuple(sorted(terms_by_model[name], key=lambda term: repr(term.input)))
        )
        for name in (sorted(terms_by_model) if names is None else names)
    ]


def load_model(terms_df: DataFrame, name: str) -> Model:
    """Load a single model from a terms table."""
    return load_models(terms_df, [name])[0]


class ModelStore:
    """A terms table partitioned by model name, with a registry of aliases such as 'current'."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._terms = PartitionedTable(spark, f"{path}/terms", "model_name")
        self._registry = Journal(spark, f"{path}/registry")

    def names(self) -> set[str]:
        return self._terms.finished()

    def save(self, *models: Model) -> None:
        """Save models, overwriting any with the same name."""
        names = [model.name for model in models]
        if invalid_names := [
            name for name in names if not re.fullmatch(r"[\w.-]+", name, re.ASCII)
        ]:
            raise ValueError(
                f"model names are folder names of letters, digits, '_', '.' and '-', got {invalid_names}"
            )
        rows = [
            (model.name, *astuple(term)) for model in models for term in model.terms
        ]
        self._terms.replace(
            create_local_df(self.spark, rows, schemas.MODEL_TERMS_SCHEMA).coalesce(1),
            names,
        )

    def load_all(self, names: Sequence[str]) -> list[Model]:
        """Load models by name or alias, preserving the order of `names`."""
        registry = self.registry()
        names = [
            registry[name]["model_name"] if name in registry else name for name in names
        ]
        if missing := sorted(set(names) - self.names()):
            raise ModelUnavailableError(f"no model is stored under the names {missing}")
        return load_models(self._terms.read(names), names) if names else []

    def load(self, name: str = CURRENT_ALIAS) -> Model:
        """Load a model by name or alias."""
        return self.load_all([name])[0]

    def registry(self) -> dict[str, dict[str, Any]]:
        """Return a mapping from each alias to its `model_name` and metadata."""
        return self._registry.latest()

    def threshold(self, model_name: str) -> float:
        """Return the model's registered threshold, defaulting to 0.5."""
        entries = (
            entry
            for entry in self.registry().values()
            if entry["model_name"] == model_name
        )
        return next(
            (entry["threshold"] for entry in entries if "threshold" in entry), 0.5
        )

    def register(self, entries: Mapping[str, Mapping[str, Any]]) -> None:
        """Upsert registry entries atomically. Each entry's `model_name` must refer to a saved model."""
        if missing := sorted(
            {entry["model_name"] for entry in entries.values()} - self.names()
        ):
            raise ModelUnavailableError(
                f"models must be saved before they are registered: {missing}"
            )
        self._registry.append({**self.registry(), **entries})
