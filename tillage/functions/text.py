"""Validation and normalization for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entered by retailers when no phone number is available.
PLACEHOLDER_NUMBER = "0000000000"


def is_non_blank(text: Column | str) -> Column:
    """Return false for empty or space-only strings and null for null input. Tabs count as non-blank."""
    return F.trim(text) != ""


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    return F.lower(text) == value.lower()


def normalize_phone_number(mobile: Column | str) -> Column:
    """Strip non-digits, then drop a leading country code 91 or trunk prefix 0 if exactly ten digits follow."""
    return F.regexp_replace(
        F.regexp_replace(mobile, "[^0-9]", ""), r"^(?:91|0)(?=[0-9]{10}\z)", ""
    )


def clean_mobile(mobile: Column | str) -> Column:
    """Normalize a mobile number to ten digits, returning null if it is invalid or the placeholder."""
    return F.regexp_substr(
        normalize_phone_number(mobile),
        F.lit(rf"^(?!{PLACEHOLDER_NUMBER})[0-9]{{10}}\z"),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip quoted or parenthesized text, punctuation and extra spaces; null if nothing remains."""
    cleaned = F.regexp_replace(F.lower(name), r'"[^"]*+"|\([^()]*+\)', " ")
    return F.nullif(
        F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit("")
    )
