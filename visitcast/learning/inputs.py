"""Input columns of the conversion model and their mapping to model terms."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from visitcast.model import Term
from visitcast.operators.distributions import ColumnSummary


@dataclass(frozen=True)
class ModelInputs:
    """A model's input columns, grouped by preprocessing method. Numeric nulls are imputed with the training mean.

    Attributes:
        standardised: Scaled to mean 0 and standard deviation 1.
        unit_ranged: Min-max scaled to [0, 1] using the training range.
        plain: Used without scaling.
        product_tags: One indicator per tag, set when products_array contains it.
        categories: One-hot encoded over the training values, including null. Unseen values contribute zero.
    """

    standardised: tuple[str, ...] = (
        "count_session",
        "count_hit",
        "totals_newvisits",
        "time_on_site",
        "bounce_rate",
        "num_interactions",
        "historic_session",
        "historic_session_page",
        "avg_session_time",
        "avg_session_time_page",
        "visits_per_day",
    )
    unit_ranged: tuple[str, ...] = (
        "sessionqualitydim",
        "time_earliest_visit",
        "time_latest_visit",
        "avg_visit_time",
    )
    plain: tuple[str, ...] = ("earliest_visit_number", "latest_visit_number")
    product_tags: tuple[str, ...] = ("fresh_food", "breakfast", "pet_supplies")
    categories: tuple[str, ...] = (
        "earliest_source",
        "latest_source",
        "earliest_medium",
        "channelgrouping",
        "device_operatingsystem",
    )

    @property
    def numeric(self) -> tuple[str, ...]:
        return (*self.standardised, *self.unit_ranged, *self.plain)

    def with_custom(self, variables: Sequence[str]) -> "ModelInputs":
        """Return a copy with shop-specific unscaled variables added, such as event flags."""
        return replace(
            self,
            plain=(
                *self.plain,
                *(name for name in variables if name not in self.numeric),
            ),
        )

    def available_in(self, columns: Collection[str]) -> "ModelInputs":
        """Return a copy restricted to the inputs present in `columns`."""
        groups = ("standardised", "unit_ranged", "plain", "categories")
        available_inputs = {
            group: tuple(name for name in getattr(self, group) if name in columns)
            for group in groups
        }
        return ModelInputs(
            **available_inputs,
            product_tags=self.product_tags if "products_array" in columns else ()
        )

    def scaling_terms(self, summaries: Mapping[str, ColumnSummary]) -> list[Term]:
        """Build terms for the scaled inputs, with fixed scaling parameters taken from `summaries`."""
        terms = []
        for name in self.standardised:
            stats = summaries[name]
            terms.append(
                Term(
                    "scaled",
                    name,
                    center=stats.mean,
                    spread=stats.std,
                    fill_value=stats.mean,
                )
            )
        for name in self.unit_ranged:
            stats = summaries[name]
            terms.append(
                Term(
                    "minmax",
                    name,
                    center=stats.low,
                    spread=stats.high - stats.low,
                    fill_value=stats.mean,
                )
            )
        return terms

    def numeric_terms(self, summaries: Mapping[str, ColumnSummary]) -> list[Term]:
        """Build all non-categorical terms."""
        return [
            Term("intercept"),
            *self.scaling_terms(summaries),
            *(
                Term("scaled", name, fill_value=summaries[name].mean)
                for name in self.plain
            ),
            *(Term("contains", "products_array", tag) for tag in self.product_tags),
        ]
