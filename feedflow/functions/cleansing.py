"""Validation and normalization rules for raw fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, as_column

# Placeholder for invalid IP addresses. It is itself invalid, so it cannot collide with a real one.
REPLACEMENT_ADDRESS = "000.00.00.000"

# \A and \z anchor to the whole string; $ would also accept a trailing newline.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_country(country: ColumnOrName) -> Column:
    """Title case, word by space-separated word: `north VEL-MOR` gives `North Vel-mor`."""
    return F.initcap(country)


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date with a four-digit year, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(day).cast("string")


def is_day_first_date(text: ColumnOrName) -> Column:
    """Check whether a raw date is valid day/month/year, as cleansing requires. False for null."""
    return parse_day_first_date(text).isNotNull()


def is_ipv4(address: ColumnOrName) -> Column:
    """Check for a dotted-decimal IPv4 address without leading zeros. False for null."""
    return F.coalesce(as_column(address).rlike(_IPV4), F.lit(False))


def sanitize_ipv4(
    address: ColumnOrName, replacement: str = REPLACEMENT_ADDRESS
) -> Column:
    """Return the address if it is valid IPv4, otherwise `replacement`."""
    return F.when(is_ipv4(address), as_column(address)).otherwise(replacement)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if it has no `@`."""
    email = as_column(email)
    return F.when(email.contains("@"), F.lower(F.trim(email)))
