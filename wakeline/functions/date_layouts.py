"""Parsing of common date formats. Formats that include a day also accept a time with an optional UTC offset."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import let
from wakeline.functions.forms import regexp_full_match

# Formats in priority order: month-first is preferred over day-first unless the values rule it out.
DATE_FORMATS = (
    "YYYY-MM-DD",
    "YYYY/MM/DD",
    "YYYY.MM.DD",
    "MM/DD/YYYY",
    "DD/MM/YYYY",
    "MM-DD-YYYY",
    "DD-MM-YYYY",
    "MM.DD.YYYY",
    "DD.MM.YYYY",
    "MM/DD/YY",
    "DD/MM/YY",
    "Mon DD YYYY",
    "Mon DD, YYYY",
    "DD Mon YYYY",
    "DD-Mon-YYYY",
    "YYYY-MM",
)

# Two-digit years map to the 100-year window starting at this year.
TWO_DIGIT_YEAR_START = 1977

# Month names are case-insensitive and may be abbreviated to their first three letters.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_TOKEN_PATTERNS = {
    "YYYY": r"(?!0000)\d{4}",
    "YY": r"\d\d",
    "MM": r"\d\d?",
    "DD": r"\d\d?",
    "Mon": "[A-Za-z]{3,9}",
}
_FORMAT_TOKEN_RE = re.compile(f"({'|'.join(_TOKEN_PATTERNS)})")
_ZONE_PATTERN = r"Z|([+-])(0\d|1[0-7]|18(?=:?00)):?([0-5]\d)"
_TIME_PATTERN = rf"(?:[ T](\d\d?):([0-5]\d)(?::([0-5]\d(?:\.\d{{1,6}})?))?(?: ?([AaPp])[Mm])?(?:{_ZONE_PATTERN})?)?"


def _extract_datetime_parts(text: Column, layout: str) -> Column:
    """Extract year, month, day, hour, minute, second, AM/PM and offset hours and minutes, separated by spaces.

    Returns null if ``text`` does not match ``layout``.
    """
    subpatterns = (
        f"({_TOKEN_PATTERNS[token]})" if token in _TOKEN_PATTERNS else re.escape(token)
        for token in _FORMAT_TOKEN_RE.split(layout)
    )
    groups = {
        token[0]: f"${index}"
        for index, token in enumerate(_FORMAT_TOKEN_RE.findall(layout), 1)
    }
    pattern = "".join(subpatterns) + (_TIME_PATTERN if "D" in groups else "")
    day_and_time = (
        f"{groups['D']} 0$4 0$5 0$6 $7 $8\\0$9 $8\\0$10"
        if "D" in groups
        else "1 0 0 0  0 0"
    )
    replacement = f"{groups['Y']} {groups['M']} {day_and_time}"
    return F.when(
        regexp_full_match(text, pattern),
        F.regexp_replace(text, rf"\A{pattern}\z", replacement),
    )


def parse_date_candidates(
    text: Column, layouts: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse ``text`` into one timestamp per format, or null on failure. Times with an offset are converted to UTC."""
    candidates = F.array(*(_extract_datetime_parts(text, layout) for layout in layouts))
    return F.transform(
        candidates,
        lambda parts: F.when(
            parts.isNotNull(), let(F.split(F.lower(parts), " "), _timestamp_from_parts)
        ),
    )


def parse_date(text: Column, layout: str) -> Column:
    return parse_date_candidates(text, [layout])[0]


def _timestamp_from_parts(parts: Column) -> Column:
    year, month, day, hour, minute, second, am_pm, *offset_parts = (
        parts[index] for index in range(9)
    )
    expanded_year = (
        F.pmod(year.cast("int") - TWO_DIGIT_YEAR_START, 100) + TWO_DIGIT_YEAR_START
    )
    year = F.when(F.length(year) == 2, expanded_year).otherwise(year.cast("int"))
    full_names = F.lit(",".join(MONTHS))
    short_names = F.lit(",".join(name[:3] for name in MONTHS))
    month = F.coalesce(
        month.try_cast("int"),
        F.greatest(F.find_in_set(month, full_names), F.find_in_set(month, short_names)),
    )
    hour = hour.cast("int")
    hour = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + (am_pm == "p").cast("int") * 12
    )
    components = (
        year,
        month,
        day.cast("int"),
        hour,
        minute.cast("int"),
        second.cast("decimal(8,6)"),
    )
    return F.try_make_timestamp_ntz(*components) - F.make_dt_interval(
        F.lit(0), *(part.cast("int") for part in offset_parts)
    )
