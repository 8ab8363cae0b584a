"""Railway identifiers: UIC station codes, their countries, and service classes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    try_element_at,
    upper,
    when,
)

from flapboard.functions.text import clean_text

UIC_WIDTH = 9
MIN_STOP_DIGITS = 6

HOME_COUNTRY = "BE"
UNKNOWN_COUNTRY = "XX"

# Maps UIC country codes (the third and fourth digits of a station code) to ISO country codes.
UIC_COUNTRIES = {
    "88": "BE",
    "84": "NL",
    "80": "DE",
    "87": "FR",
    "82": "LU",
    "85": "CH",
    "83": "IT",
    "81": "AT",
    "70": "GB",
    "54": "CZ",
    "78": "HR",
    "79": "SI",
    "76": "NO",
    "74": "SE",
    "86": "DK",
    "71": "ES",
    "94": "PT",
    "75": "TR",
    "72": "RS",
}

UNCLASSIFIED_TYPE = "TRN"
SUBURBAN_TYPE = "S"
_SUBURBAN_LINE_PATTERN = r"^S([0-9]+)\z"
_TYPE_WIDTH = 8


def uic_from_station_id(station_id: Column | str) -> Column:
    """Extract the code after a feed id's last dot as a 9-character UIC code; empty if missing."""
    code = clean_text(substring_index(station_id, ".", -1))
    return coalesce(lpad(code, UIC_WIDTH, "0"), lit(""))


def uic_from_stop_id(stop_id: Column | str) -> Column:
    """Build a UIC code from the digits of a timetable stop id; null if there are too few."""
    digits = regexp_replace(stop_id, "[^0-9]+", "")
    return when(length(digits) >= MIN_STOP_DIGITS, lpad(digits, UIC_WIDTH, "0"))


def country_from_uic(uic_code: Column) -> Column:
    """Derive a station's country from its UIC code, since the feed does not provide it."""
    map_entries = ", ".join(
        f"'{number}', '{country}'" for number, country in UIC_COUNTRIES.items()
    )
    country = try_element_at(expr(f"map({map_entries})"), substring(uic_code, 3, 2))
    return coalesce(country, lit(UNKNOWN_COUNTRY))


def split_vehicle_type(vehicle_type: Column) -> tuple[Column, Column]:
    """Split an already trimmed vehicle type into its service class and line.

    The feed labels suburban trains by line, such as ``S41``; these all map to class ``S``.
    """
    code = upper(vehicle_type)
    line = nullif(regexp_extract(code, _SUBURBAN_LINE_PATTERN, 1), lit(""))
    type_code = coalesce(
        when(code.rlike(_SUBURBAN_LINE_PATTERN), SUBURBAN_TYPE),
        substring(code, 1, _TYPE_WIDTH),
        lit(UNCLASSIFIED_TYPE),
    )
    return type_code, substring(line, 1, _TYPE_WIDTH)
