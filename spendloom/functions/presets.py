"""Date range presets such as LAST_7_DAYS, for job arguments and request log columns."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    date_sub,
    dayofmonth,
    lit,
    sequence,
    translate,
    trunc,
    try_element_at,
    upper,
    when,
)

from spendloom.functions.dates import date_literal
from spendloom.functions.text import (
    ColumnOrName,
    as_column,
    first_non_empty,
    trim_whitespace,
)

TRAILING_DAYS = {
    "LAST_7_DAYS": 7,
    "LAST_30_DAYS": 30,
    "LAST_90_DAYS": 90,
    "LAST_180_DAYS": 180,
}
PRESETS = (*TRAILING_DAYS, "THIS_MONTH", "LAST_MONTH")
DEFAULT_PRESET = "LAST_30_DAYS"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`. A reversed range is empty."""

    start: date
    end: date

    @property
    def length(self) -> int:
        """The number of days in the range."""
        return max((self.end - self.start).days + 1, 0)

    def previous(self) -> "DateRange":
        """Return the range of the same length that ends the day before this one starts."""
        return DateRange(self.start - timedelta(self.length), self.start - timedelta(1))

    def holds(self, date_col: ColumnOrName) -> Column:
        """Check whether a date column falls within the range."""
        return as_column(date_col).between(
            date_literal(self.start), date_literal(self.end)
        )

    def days(self) -> Column:
        """Return the range as a constant array of dates."""
        return (
            sequence(lit(self.start), lit(self.end))
            if self.length
            else array().cast("array<date>")
        )


def resolve_preset(
    preset: str | None, as_of: date, allowed: tuple[str, ...] = PRESETS
) -> DateRange:
    """Resolve a preset to a date range relative to `as_of`. Trailing ranges include `as_of`.

    Case, surrounding whitespace and dashes are normalized. A missing preset uses the default, and an unknown preset
    raises ValueError.
    """
    name = (preset or DEFAULT_PRESET).strip().upper().replace("-", "_")
    if name not in allowed:
        raise ValueError(
            f"Unknown date preset {preset!r}; use one of {', '.join(allowed)}"
        )
    if name in TRAILING_DAYS:
        return DateRange(as_of - timedelta(TRAILING_DAYS[name] - 1), as_of)
    end = as_of if name == "THIS_MONTH" else as_of - timedelta(as_of.day)
    return DateRange(end.replace(day=1), end)


def normalize_preset_name(raw_preset: ColumnOrName) -> Column:
    """Normalize a user-entered preset name. The result is not validated against `PRESETS`."""
    return translate(
        upper(trim_whitespace(first_non_empty(raw_preset, lit(DEFAULT_PRESET)))),
        "-",
        "_",
    )


def preset_bounds(preset: ColumnOrName, as_of: ColumnOrName) -> dict[str, Column]:
    """Return the `range_start` and `range_end` expressions for a column containing one of `PRESETS`."""
    preset = as_column(preset)
    as_of = as_column(as_of)
    days_by_preset = create_map(
        *(lit(item) for entry in TRAILING_DAYS.items() for item in entry)
    )
    end = when(preset == "LAST_MONTH", date_sub(as_of, dayofmonth(as_of))).otherwise(
        as_of
    )
    start = coalesce(
        date_sub(end, try_element_at(days_by_preset, preset) - 1), trunc(end, "month")
    )
    return {"range_start": start, "range_end": end}
