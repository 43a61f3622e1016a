"""Parse and validate date arguments for warehouse runs."""

import re
from datetime import date, timedelta

from clickloom.functions.times import DATE_PATTERN


class InvalidRunDate(ValueError):
    """Raised for an invalid date argument, before any data is written."""


def parse_run_date(text: str | None) -> date:
    """Parse `text` as a date in strict yyyy-MM-dd format."""
    if not isinstance(text, str) or not re.fullmatch(DATE_PATTERN, text):
        raise InvalidRunDate(f"a run date must be written yyyy-MM-dd, not {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRunDate(f"there is no day {text}") from error


def dates_between(first_date: str, last_date: str) -> list[str]:
    """Return all run dates from `first_date` to `last_date`, inclusive."""
    start = parse_run_date(first_date)
    end = parse_run_date(last_date)
    if start > end:
        raise InvalidRunDate(
            f"the range {first_date} to {last_date} ends before it starts"
        )
    return [
        str(start + timedelta(days=offset)) for offset in range((end - start).days + 1)
    ]
