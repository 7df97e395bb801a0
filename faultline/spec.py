"""The sensor table specification used by the cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from faultline.functions.means import MeanPolicy


@dataclass(frozen=True)
class CleaningSpec:
    """Parsing, imputation and filtering rules for a sensor table.

    Attributes:
        id_col: A unique integer column that defines the row order.
        label: The class column.
        default_label: The class assigned to rows whose label is null.
        keys: The grouping columns for imputation.
        policies: The precision of the group mean for every measure.
        features: The feature columns of the clean table, in the order the models expect.
        percent: The measures that are written with a percent sign.
        merges: Derived columns, each mapped to its two redundant source measures.
        required: The columns that must have a value after imputation for a row to be kept.
        whole_features: The features that are truncated to integers.
        fraction_features: The features that are converted from percentages to fractions.
    """

    id_col: str
    label: str
    default_label: str
    keys: tuple[str, ...]
    policies: Mapping[str, MeanPolicy]
    features: tuple[str, ...]
    percent: tuple[str, ...] = ()
    merges: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    whole_features: tuple[str, ...] = ()
    fraction_features: tuple[str, ...] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        """The sensor columns of the raw table."""
        return tuple(self.policies)

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The string columns required in the raw table."""
        return (*self.keys, *self.measures, self.label)

    @property
    def signature(self) -> tuple[str, ...]:
        """The deduplication key columns of the clean table."""
        return (*self.features, self.label)

    def sources_of(self, name: str) -> tuple[str, ...]:
        """Return the raw source columns for the given column."""
        return self.merges.get(name, (name,))

    def narrowed(self, columns: Iterable[str] | None = None) -> CleaningSpec:
        """Return a copy with only the measures that ``columns`` (by default, the clean table) depend on."""
        selected_cols = set(
            (*self.features, *self.required) if columns is None else columns
        )
        source_cols = {
            source for name in selected_cols for source in self.sources_of(name)
        }
        return replace(
            self,
            policies={
                name: policy
                for name, policy in self.policies.items()
                if name in source_cols
            },
            percent=tuple(name for name in self.percent if name in source_cols),
            merges={
                name: pair
                for name, pair in self.merges.items()
                if name in selected_cols
            },
        )
