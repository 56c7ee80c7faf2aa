"""Declarative description of a labelled table.

A :class:`FeatureSpec` names the key, the label, the ordered features and which of
them are categories.  Every operator takes a spec instead of naming columns, so the
same code trains on any labelled table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of a labelled table.

    ``features`` is the declared slot order of the assembled vector; a categorical
    feature contributes its one-hot block at its place in that order.
    """

    key: str
    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label_alias: str | None = None
    identifiers: tuple[str, ...] = ()

    def __post_init__(self):
        unknown = set(self.categorical) - set(self.features)
        if unknown:
            raise ValueError(f"categorical columns not among the features: {sorted(unknown)}")

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.features if c not in self.categorical)

    @property
    def target(self) -> str:
        """Name of the label after renaming."""
        return self.label_alias or self.label

    def code_col(self, column: str) -> str:
        return f"{column.lower()}_code"

    def onehot_col(self, column: str) -> str:
        return f"{column.lower()}_onehot"

    def assembler_inputs(self) -> list[str]:
        """Assembler inputs in slot order: numbers as they are, categories as blocks."""
        return [self.onehot_col(c) if c in self.categorical else c for c in self.features]

    def without(self, *columns: str) -> "FeatureSpec":
        """The same spec with some features left out (for ablations)."""
        drop = set(columns)
        return replace(
            self,
            features=tuple(c for c in self.features if c not in drop),
            categorical=tuple(c for c in self.categorical if c not in drop),
        )


# The bank customer-attrition table: label Exited (renamed Churned), key id,
# identifiers id, CustomerId and Surname, and ten features in slot order.
CUSTOMER_SPEC = FeatureSpec(
    key="id",
    label="Exited",
    label_alias="Churned",
    features=(
        "CreditScore",
        "Geography",
        "Gender",
        "Age",
        "Tenure",
        "Balance",
        "NumOfProducts",
        "HasCrCard",
        "IsActiveMember",
        "EstimatedSalary",
    ),
    categorical=("Geography", "Gender"),
    identifiers=("id", "CustomerId", "Surname"),
)

# Column types of the labelled customer table, in table order.
CUSTOMER_COLUMNS = (
    ("id", "bigint"),
    ("CustomerId", "bigint"),
    ("Surname", "string"),
    ("CreditScore", "int"),
    ("Geography", "string"),
    ("Gender", "string"),
    ("Age", "double"),
    ("Tenure", "int"),
    ("Balance", "double"),
    ("NumOfProducts", "int"),
    ("HasCrCard", "double"),
    ("IsActiveMember", "double"),
    ("EstimatedSalary", "double"),
    ("Exited", "int"),
)


def feature_types(spec: FeatureSpec, columns=CUSTOMER_COLUMNS) -> list[tuple[str, str]]:
    """(feature, type) in slot order, types taken from a column listing."""
    types = dict(columns)
    return [(c, types[c]) for c in spec.features]
