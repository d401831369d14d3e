"""Per-shop, per-environment settings and their TOML loader."""

import tomllib
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any
from urllib.parse import quote_plus

from visitcast.functions.scores import ScoreBins
from visitcast.learning.inputs import ModelInputs
from visitcast.operators.features import SERVING_RULES, FeatureRules
from visitcast.sources.models import CURRENT_ALIAS


@dataclass(frozen=True)
class TableNames:
    """Names of the job output directories under the output root."""

    training: str = "training_table"
    monthly_training: str = "monthly_training_table"
    backtest: str = "prediction_table"
    daily: str = "daily_table"
    evaluation: str = "evaluation_table"
    thresholds: str = "threshold_choice"
    results: str = "results_table"
    staging: str = "staging_table"
    scores: str = "daily_scores"
    replay: str = "replayed_scores"
    sign_ins: str = "sign_in_map"
    rollup: str = "visitor_rollup"
    profile: str = "profile"
    study: str = "study"
    streams: str = "streams"
    models: str = "models"
    exports: str = "exports"


@dataclass(frozen=True)
class Settings:
    """Data paths and model training and serving configuration for a shop.

    Attributes:
        sessions: Path to the session table.
        output: Root directory for all job output. A brand set in the rules gets its own subdirectory.
        visitor_id_column: Name of the visitor ID column in the session table.
        training_days, monthly_days, backtest_days: Number of target days for each type of feature table build.
        lookback_days: Number of days of visitor history to include.
        rules: Definitions of the label, the conversion point and shop-specific flags.
        inputs: Standard model input columns, used where present in the feature table.
        custom_variables: Subset of the flags to use as model inputs.
        class_weights: Weights for non-converters and converters; balanced by default.
        model_name: Name or alias of the model to serve.
        model_terms: Path to a model terms table to load the model from instead of the shop's model store.
        audience_threshold: Probability above which a visitor is included in the daily audience.
        bins: Score bins to upload.
        dimension: Column name the destinations expect for the score bin.
        destinations: Path to the destination table. Omit in environments where uploads are not allowed.
        exclude_users: Whether to exclude visitors in the table at the `crm_users` path from the results.
        sign_in_dimension: Custom dimension containing the signed-in account. When set, known customers are
            excluded on every device they have signed in from.
    """

    sessions: str
    output: str
    visitor_id_column: str = "clientid"
    training_days: int = 90
    monthly_days: int = 30
    backtest_days: int = 60
    lookback_days: int = 30
    rules: FeatureRules = SERVING_RULES
    inputs: ModelInputs = ModelInputs()
    custom_variables: tuple[str, ...] = ()
    class_weights: tuple[float, float] | None = None
    model_name: str = CURRENT_ALIAS
    model_terms: str | None = None
    audience_threshold: float = 0.21
    bins: ScoreBins = ScoreBins()
    dimension: str = "dimension21"
    destinations: str | None = None
    exclude_users: bool = False
    crm_users: str | None = None
    sign_in_dimension: int | None = None
    tables: TableNames = TableNames()

    def __post_init__(self) -> None:
        if self.exclude_users and self.crm_users is None:
            raise ValueError("exclude_users needs the path of crm_users")

    @property
    def label(self) -> str:
        return self.rules.label_column

    def path(self, dir_name: str) -> str:
        """Return the path to an output directory, scoped to the brand if one is set."""
        if self.rules.brand is None:
            return f"{self.output}/{dir_name}"
        return f"{self.output}/brand_{quote_plus(self.rules.brand)}/{dir_name}"


def load_settings(path: str, environment: str) -> Settings:
    """Load settings from a TOML file, overriding `[default]` with the environment's section."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if environment not in sections:
        raise ValueError(f"{path} has no section [{environment}]")
    config: dict[str, Any] = {}
    for section in (sections.get("default", {}), sections[environment]):
        for name, value in _list_to_tuple(section).items():
            is_nested = name in ("rules", "inputs", "bins", "tables")
            config[name] = (
                replace(config.get(name, getattr(Settings, name)), **value)
                if is_nested
                else value
            )
    return Settings(**config)


def _list_to_tuple(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _list_to_tuple(item) for name, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
