"""Train and save conversion models: a single model, feature variants, or monthly retraining."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL
from visitcast.functions.sql import quoted
from visitcast.functions.times import shard_name
from visitcast.learning.conversion import TrainingResult, fit_conversion_models
from visitcast.learning.inputs import ModelInputs
from visitcast.model import Model
from visitcast.sources.models import CURRENT_ALIAS, ModelStore
from visitcast.sources.tables import (
    MAX_DAYS,
    collect_at_most,
    filter_by_day,
    create_local_df,
)

log = logging.getLogger(__name__)

_MONTHLY_REPORT_SCHEMA = {
    "model_name": "string",
    "previous_model": "string",
    "warm_start": "boolean",
    "is_current": "boolean",
    "train_rows": "bigint",
    "positives": "bigint",
    "start_loss": "double",
    "final_loss": "double",
    "iterations": "int",
}


def build_leakage_variants(suspect_features: Sequence[str]) -> dict[str, Sequence[str]]:
    """Map each ablation variant to its custom variables, dropping suspect features cumulatively until none remain.

    A large drop in accuracy after removing a feature suggests label leakage.
    """
    ablations = {
        f"no_{name}": suspect_features[i + 1 :]
        for i, name in enumerate(suspect_features[:-1])
    }
    return {"all_features": suspect_features, **ablations, "no_custom_dimensions": ()}


@dataclass(frozen=True)
class Trainer:
    """Fits each model on one feature table partition covering `target_days` days, and saves it to `store`."""

    rows: DataFrame
    store: ModelStore
    target_days: int = 30
    inputs: ModelInputs = ModelInputs()
    custom_variables: Sequence[str] = ()
    label: str = LABEL
    class_weights: Sequence[float] | None = None

    def model_name(self, target_date: date, suffix: str) -> str:
        """Build a model name from the training window and a suffix."""
        end_date = target_date + timedelta(self.target_days)
        return f"prop_model_{shard_name(target_date)}_{shard_name(end_date)}_{suffix}"

    def train(self, target_date: date, suffix: str) -> Model | None:
        """Fit, save and reload a model registered as `suffix`. Return None if there are fewer than two classes."""
        return (
            self.store.load(suffix)
            if self.train_variants(target_date, {suffix: self.custom_variables})
            else None
        )

    def train_variants(
        self, target_date: date, variants: Mapping[str, Sequence[str]]
    ) -> dict[str, TrainingResult]:
        """Fit, save and register one model per variant, using that variant's custom variables."""
        inputs = {
            self.model_name(target_date, name): self.inputs.with_custom(cols)
            for name, cols in variants.items()
        }
        results = dict(zip(variants, self._fit_and_save(target_date, inputs)))
        if results:
            self.store.register(
                {name: _to_training_record(result) for name, result in results.items()}
            )
        return results

    def retrain_monthly(self, from_scratch: bool = False) -> DataFrame:
        """Train on each partition after the last trained one, oldest first, warm-starting from the previous model.

        A model is promoted to current only after it is saved, so an interrupted run resumes where it left off.
        Months whose partition has changed since training are retrained.
        With `from_scratch`, the first new model starts from zero weights. Returns one row per month trained so far.
        """
        versions = self._fill_versions()
        months = self._months()
        changed_dates = [
            day
            for day in versions
            if day in months and months[day].get("fill") != versions[day]
        ]
        for target_date in changed_dates + [
            day for day in versions if day > max(months, default=date.min)
        ]:
            prev_date = max((day for day in months if day < target_date), default=None)
            prev_model = (
                self.store.load(months[prev_date]["model_name"])
                if prev_date and not from_scratch
                else None
            )
            inputs = {
                self.model_name(target_date, "monthly"): self.inputs.with_custom(
                    self.custom_variables
                )
            }
            for result in self._fit_and_save(target_date, inputs, prev_model):
                lineage = {
                    "previous_model": prev_model and prev_model.name,
                    "warm_start": bool(prev_model),
                }
                entry = months[target_date] = (
                    _to_training_record(result)
                    | lineage
                    | {"fill": versions[target_date]}
                )
                self.store.register(
                    {
                        f"monthly/{target_date}": entry,
                        CURRENT_ALIAS: months[max(months)],
                    }
                )
                from_scratch = False
        return self._monthly_report()

    def _fill_versions(self) -> dict[date, str]:
        """Return an order-independent checksum of each partition's rows, sorted by ascending date."""
        checksum = F.sum(
            F.xxhash64(*map(quoted, self.rows.columns)).cast("decimal(38)")
        ).cast("string")
        return dict(
            sorted(
                collect_at_most(
                    self.rows.groupBy("target_date").agg(checksum), MAX_DAYS, "fills"
                )
            )
        )

    def _fit_and_save(
        self,
        target_date: date,
        inputs: Mapping[str, ModelInputs],
        prev_model: Model | None = None,
    ) -> list[TrainingResult]:
        train_df = filter_by_day(self.rows, target_date)
        results = fit_conversion_models(
            train_df, inputs, self.label, self.class_weights, prev_model
        )
        if results:
            self.store.save(*(result.model for result in results))
        else:
            log.warning(
                "the fill of %s has fewer than two classes, so no model was fitted",
                target_date,
            )
        return results

    def _months(self) -> dict[date, dict]:
        aliases = (
            (alias.partition("/"), entry)
            for alias, entry in self.store.registry().items()
        )
        return {
            date.fromisoformat(day): entry
            for (prefix, _, day), entry in aliases
            if prefix == "monthly" and day
        }

    def _monthly_report(self) -> DataFrame:
        current = self.store.registry().get(CURRENT_ALIAS, {}).get("model_name")
        months = {
            day: {**entry, "is_current": entry["model_name"] == current}
            for day, entry in self._months().items()
        }
        rows = [
            (day, *(entry[name] for name in _MONTHLY_REPORT_SCHEMA))
            for day, entry in sorted(months.items())
        ]
        schema = ", ".join(
            f"{col} {dtype}"
            for col, dtype in {"target_date": "date", **_MONTHLY_REPORT_SCHEMA}.items()
        )
        return create_local_df(self.rows.sparkSession, rows, schema)


def _to_training_record(result: TrainingResult) -> dict:
    return {
        "model_name": result.model.name,
        "train_rows": result.rows,
        "positives": result.positives,
        "start_loss": result.start_loss,
        "final_loss": result.final_loss,
        "iterations": result.iterations,
    }
