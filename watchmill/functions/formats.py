"""Format validation and normalization for contracts, MAC addresses, IDs and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    substring,
    trim,
    unhex,
    when,
)

# Field formats and limits of the viewing-log export.
CONTRACT_PATTERN = "[A-Z]{2,%d}[0-9]+"
MAC_PATTERN = "[0-9A-Fa-f]{12}|(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}"
CANONICAL_MAC_PATTERN = "[0-9A-F]{12}"
EVENT_ID_PATTERN = "[A-Za-z0-9_-]+"
DURATION_CAP = 86_400
TEST_APP = "BHD"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex; return false for null.

    Uses strict anchors because `$` would also accept a trailing newline.
    """
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def is_missing(text: Column) -> Column:
    """Check for null, empty or space-only strings. Tabs and no-break spaces count as content."""
    return text.isNull() | (trim(text) == "")


def is_contract(text: Column, max_letters: int = 5) -> Column:
    """Check for two to `max_letters` uppercase letters (region and plan) followed by digits."""
    return matches(text, CONTRACT_PATTERN % max_letters)


def is_canonical_mac(text: Column) -> Column:
    """Check for 12 uppercase hex digits, the output of `normalize_mac` for a valid address."""
    return matches(text, CANONICAL_MAC_PATTERN)


def is_mac(text: Column) -> Column:
    """Check for 12 hex digits or six colon-separated hex pairs, ignoring case."""
    return matches(text, MAC_PATTERN)


def normalize_mac(text: Column) -> Column:
    """Uppercase a valid MAC address and strip its colons; leave other values unchanged."""
    # An unhex/hex round trip uppercases without loading the Unicode case tables.
    canonical_mac = F.hex(unhex(replace(text, lit(":"))))
    return when(is_mac(text), canonical_mac).otherwise(text)


def oui_prefix(device_mac: Column) -> Column:
    """Return the manufacturer OUI, the first six digits of a normalized MAC address."""
    return substring(device_mac, 1, 6)


def is_valid_duration(seconds: Column) -> Column:
    """Check for a duration from one second to one day inclusive; return false for null."""
    return seconds.isNotNull() & seconds.between(1, DURATION_CAP)


def has_non_ascii(text: Column) -> Column:
    """Check whether the string contains a multibyte UTF-8 character."""
    return octet_length(text) > length(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse Unicode whitespace to single spaces and trim; return null if the result is empty."""
    return nullif(trim(regexp_replace(text, r"(?U)\s+", " ")), lit(""))
