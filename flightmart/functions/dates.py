"""Flight dates, date keys and the date range that a warehouse covers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

# The columns that make up a flight's scheduled date.
DATE_PARTS = ("flight_year", "flight_month", "flight_day")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the calendar starts on {self.first_day}, after its end on {self.last_day}"
            )

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)

    def covers(self, date_col: str) -> Column:
        """Return whether a date or timestamp is within the date range, or false if it is null."""
        # Comparing the distance from the midpoint references the column only once.
        # BETWEEN would evaluate a derived date twice in a filter.
        span_days = (self.last_day - self.first_day).days
        return expr(
            f"(abs(2 * datediff(date({date_col}), DATE'{self.first_day}') - {span_days}) <= {span_days}) IS TRUE"
        )


DEFAULT_CALENDAR = Calendar(date(2015, 1, 1), date(2015, 12, 31))


def date_from_parts(year_col: str, month_col: str, day_col: str) -> Column:
    """Build a date from year, month and day columns, returning null for invalid dates such as 30 February."""
    is_valid_month = f"{year_col} BETWEEN 1 AND 9999 AND {month_col} BETWEEN 1 AND 12"
    days_in_month = (
        f"if({is_valid_month}, day(last_day(make_date({year_col}, {month_col}, 1))), 0)"
    )
    return expr(
        f"if({day_col} >= 1 AND {day_col} <= {days_in_month}, make_date({year_col}, {month_col}, {day_col}), NULL)"
    )


def flight_date_text() -> Column:
    """Format a flight's date as an unpadded year-month-day string, even if the date is invalid."""
    return concat_ws("-", *DATE_PARTS)


def date_key(date_col: str) -> Column:
    """Return the yyyymmdd date key of a date or timestamp."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")
