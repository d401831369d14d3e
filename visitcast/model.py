"""Logistic regression model represented as a list of terms, each storing its fitted feature transform."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from visitcast.functions.sql import literal, quoted
from visitcast.functions.text import contains_flag

TERM_KINDS = ("intercept", "scaled", "minmax", "equals", "contains")

# Model size is capped because every task holds the weights in memory during training and scoring.
MAX_TERMS = 2_000_000


@dataclass(frozen=True)
class Term:
    """One additive term of the log odds: `weight` times a feature value determined by `kind`.

    intercept: 1.
    scaled: (x - center) / spread, imputing a null x with `fill_value`; 0 if the spread is 0.
    minmax: same as scaled, clipped to [0, 1].
    equals: 1 if x equals `category` or both are null.
    contains: 1 if x contains `category`.
    """

    kind: str
    input_column: str = ""
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0
    fill_value: float = 0.0
    weight: float = 0.0

    def __post_init__(self) -> None:
        if self.kind not in TERM_KINDS:
            raise ValueError(f"a term's kind is one of {TERM_KINDS}, got {self.kind!r}")

    @property
    def input(self) -> tuple[str, str, str | None]:
        """Key that identifies this term across models."""
        return self.kind, self.input_column, self.category

    @property
    def value(self) -> str:
        """SQL expression for the unweighted feature value. Never evaluates to null."""
        column = quoted(self.input_column)
        if self.kind == "intercept":
            return "1D"
        if self.kind == "equals":
            return f"double(string({column}) <=> {literal(self.category)})"
        if self.kind == "contains":
            return f"double({contains_flag(column, self.category)})"
        if self.spread == 0:
            return "0D"
        scaled = f"({self._centred} / {literal(self.spread)})"
        return scaled if self.kind == "scaled" else f"least(greatest({scaled}, 0D), 1D)"

    def summand(self, unit: float) -> str:
        """Return a SQL expression for `weight * value / unit`."""
        if self.kind == "scaled" and self.spread:
            return f"{literal(self.weight / unit / self.spread)} * {self._centred}"
        return f"{literal(self.weight / unit)} * {self.value}"

    @property
    def _centred(self) -> str:
        return f"(coalesce(double({quoted(self.input_column)}), {literal(self.fill_value)}) - {literal(self.center)})"


@dataclass(frozen=True)
class Model:
    name: str
    terms: Sequence[Term]

    @classmethod
    def linear(
        cls,
        name: str,
        intercept: float,
        weights: Mapping[str, float],
        fill_values: Mapping[str, float],
    ) -> "Model":
        """Build a model on unscaled columns, imputing nulls with `fill_values`."""
        feature_terms = (
            Term("scaled", column, fill_value=fill_values[column], weight=w)
            for column, w in weights.items()
        )
        return cls(name, (Term("intercept", weight=intercept), *feature_terms))

    @property
    def input_columns(self) -> list[str]:
        return sorted(
            {term.input_column for term in self.terms if term.kind != "intercept"}
        )
