"""Record-level cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.cleansing import (
    format_iso_date,
    normalize_country,
    parse_day_first_date,
    parse_iso_date,
    sanitize_ipv4,
)


def cleanse_records(records: DataFrame, keep_iso_dates: bool = False) -> DataFrame:
    """Title-case `country`, format `date` as yyyy-MM-dd and replace an invalid `ip_address`.

    No rows are dropped and other columns pass through. With `keep_iso_dates`, dates already in
    ISO format are preserved, which makes cleansing idempotent.
    """
    parsed_date = parse_day_first_date("date")
    if keep_iso_dates:
        parsed_date = F.coalesce(parse_iso_date("date"), parsed_date)
    return records.withColumns(
        {
            "country": normalize_country("country"),
            "date": format_iso_date(parsed_date),
            "ip_address": sanitize_ipv4("ip_address"),
        }
    )
