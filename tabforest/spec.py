"""The fixed layout of a graded-sample table.

Landed files bind their fields by position to these twelve names: eleven
physicochemical measurements followed by the integer grade.  The header line of
a file never names or types anything.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven measurement columns, in file order, then the grade column.
FEATURES: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)
LABEL = "quality"
COLUMNS: tuple[str, ...] = FEATURES + (LABEL,)


@dataclass(frozen=True)
class TableSpec:
    """Column names, delimiter and label range of a delimited sample file."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    delimiter: str = ";"
    # Grades are class indices; MLlib needs whole labels in [0, 100).
    min_label: int = 0
    max_label: int = 99
    # Grades 0 to 8 give nine class slots in every vote vector.
    num_classes: int = 9

    @property
    def columns(self) -> tuple[str, ...]:
        return self.features + (self.label,)

    @property
    def n_fields(self) -> int:
        return len(self.features) + 1


DEFAULT_SPEC = TableSpec()
# Training takes grades 0 to 8 only, so that every class has a vote slot.
TRAINING_SPEC = TableSpec(max_label=8)
