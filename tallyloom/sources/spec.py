"""Source specifications and column cleaning rules.

Values are processed in two stages. *Typing* interprets the raw text: missing values become null and
money becomes numeric. *Cleaning* normalizes the result by trimming, parsing timestamps, filling
nulls and so on. Deduplication compares rows after typing but before cleaning, so `10.0` is a
duplicate of `10.00`, while ` card` and `card` are distinct.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallyloom.errors import MissingColumnsError
from tallyloom.functions.numbers import money
from tallyloom.functions.text import null_if_missing, trimmed
from tallyloom.functions.times import ISO, parse_first_matching_format


@dataclass(frozen=True)
class ColumnRule:
    """Pass-through base rule. Subclass it as a frozen dataclass to support a new column type."""

    def typed(self, raw_col: Column) -> Column:
        """Convert a raw value to its typed representation."""
        return raw_col

    def cleaned(self, typed_col: Column) -> Column:
        """Normalize a typed value."""
        return typed_col


@dataclass(frozen=True)
class FloatRule(ColumnRule):
    """Floating-point rule: convert NaN to null."""

    def typed(self, raw_col: Column) -> Column:
        return when(~isnan(raw_col), raw_col)


@dataclass(frozen=True)
class TextRule(ColumnRule):
    """String rule: trim, replace missing values with `fill`, then apply `case`."""

    fill: str | None = None
    case: Callable[[Column], Column] | None = None

    def typed(self, raw_col: Column) -> Column:
        return null_if_missing(raw_col.cast("string"))

    def cleaned(self, typed_col: Column) -> Column:
        text = trimmed(typed_col)
        if self.fill is not None:
            text = coalesce(text, lit(self.fill))
        return self.case(text) if self.case else text


@dataclass(frozen=True)
class MoneyRule(ColumnRule):
    """Money rule: use `fill` for missing or unparseable amounts, then clamp to at least `floor`."""

    fill: int | None = None
    floor: int | None = None

    def typed(self, raw_col: Column) -> Column:
        return money(raw_col.cast("string"))

    def cleaned(self, typed_col: Column) -> Column:
        amount = typed_col if self.fill is None else coalesce(typed_col, lit(self.fill))
        if self.floor is None:
            return amount
        return when(amount < self.floor, self.floor).otherwise(amount)


@dataclass(frozen=True)
class TimestampRule(ColumnRule):
    """Timezone-naive timestamp rule: parse with the first match in `formats`, or return null."""

    formats: tuple[str, ...] = (ISO,)

    def typed(self, raw_col: Column) -> Column:
        return null_if_missing(raw_col.cast("string"))

    def cleaned(self, typed_col: Column) -> Column:
        return parse_first_matching_format(typed_col, self.formats)


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """The schema and cleaning rules of an export. Undeclared columns pass through.

    Attributes:
        name: The source name used in file names, logs and result tables.
        key: The join key used to match rows to other sources.
        layout: The expected schema, for inputs whose schema cannot be inferred, such as streams.
        required: The columns that must be present for the export to be accepted.
        rules: Rules by column name. Other columns get the default rule for their type.
        allowed: Allowed cleaned values by column name. Rows with other values are dropped.
        extra_steps: Custom transformations, applied last.
    """

    name: str
    key: str
    layout: StructType
    required: tuple[str, ...]
    rules: Mapping[str, ColumnRule] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    extra_steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def rule_for(self, column: StructField) -> ColumnRule:
        """Return a column's declared rule, falling back to the default for its type."""
        if column.name in self.rules:
            return self.rules[column.name]
        if isinstance(column.dataType, StringType):
            return TextRule()
        if isinstance(column.dataType, (FloatType, DoubleType)):
            return FloatRule()
        return ColumnRule()

    def columns_with(self, rule_type: type[ColumnRule]) -> list[str]:
        """Return the columns declared with a rule of the given type."""
        return [
            name for name, rule in self.rules.items() if isinstance(rule, rule_type)
        ]

    def undeclared(self, columns: Iterable[str]) -> list[str]:
        """Return the given columns that are not required and have no declared rule."""
        return [
            name
            for name in columns
            if name not in self.required and name not in self.rules
        ]

    def with_rules(self, **rules: ColumnRule) -> "SourceSpec":
        """Return a copy with the given column rules added or overridden."""
        return replace(self, rules={**self.rules, **rules})

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise `MissingColumnsError` listing any missing required columns (case-sensitive)."""
        available_columns = set(columns)
        missing_columns = [
            name for name in self.required if name not in available_columns
        ]
        if missing_columns:
            raise MissingColumnsError(self.name, missing_columns)
