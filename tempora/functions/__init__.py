from tempora.functions.calendar import DEFAULT_CALENDAR, StudyCalendar
from tempora.functions.columns import (
    as_date,
    date_from_parts,
    day_array,
    split_token,
    strict_int,
    surrogate_key,
    utc_date,
)

__all__ = [
    "DEFAULT_CALENDAR",
    "StudyCalendar",
    "as_date",
    "date_from_parts",
    "day_array",
    "split_token",
    "strict_int",
    "surrogate_key",
    "utc_date",
]
