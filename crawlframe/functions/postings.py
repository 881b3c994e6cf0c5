"""Cleaning rules for job posting fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.text import contains_keyword

# Maps phrases to contract types, in priority order: the first match is used.
CONTRACT_PHRASES = {
    "full-time": "Full-Time",
    "part-time": "Part-Time",
    "contract": "Contract",
}
UNKNOWN = "Unknown"


def iso_date_text(text: Column | str) -> Column:
    """Extract the first ``YYYY-MM-DD`` substring, or null. The result is a string and isn't validated as a date."""
    return F.regexp_substr(text, F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))


def extract_contract_type(description: Column | str) -> Column:
    """Extract the contract type from a description, or null if no phrase matches."""
    rules = CONTRACT_PHRASES.items()
    return F.coalesce(
        *(
            F.when(contains_keyword(description, phrase), label)
            for phrase, label in rules
        )
    )


def contract_type(description: Column | str) -> Column:
    """Extract the contract type from a description, defaulting to ``Unknown``."""
    return F.coalesce(extract_contract_type(description), F.lit(UNKNOWN))
