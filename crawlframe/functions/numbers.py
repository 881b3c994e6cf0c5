"""Expressions for parsing numbers from page text. Unparseable input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.text import as_column, strip

# The pound sign, and the mojibake character that precedes it when UTF-8 is decoded as Latin-1.
CURRENCY_SYMBOLS = "£Â"

# CSS class tokens for ratings of one to five stars.
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def parse_price(text: Column | str) -> Column:
    """Parse a price like ``£12.50``; null unless the amount is digits with an optional sign and decimal point."""
    amount = strip(F.translate(text, CURRENCY_SYMBOLS, ""))
    return F.regexp_extract(
        amount, r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z", 0
    ).try_cast("double")


def parse_rating(classes: Column | str) -> Column:
    """Parse the star rating from the second token of a class list: 0 if unrecognized, null if missing."""
    rating_word = F.get(F.regexp_extract_all(classes, F.lit(r"\S+"), 0), 1)
    return F.array_position(F.lit(list(RATING_WORDS)), rating_word).cast("int")


def first_number(text: Column | str) -> Column:
    """Parse the first digit sequence, e.g. 3 for ``3 of 12``; 0 if there are no digits, null on bigint overflow."""
    return _parse_digits(F.regexp_extract(text, "[0-9]+", 0))


def joined_digits(text: Column | str) -> Column:
    """Parse all digits as one number, e.g. 312 for ``3 of 12``; 0 if there are no digits, null on bigint overflow."""
    return _parse_digits(F.regexp_replace(text, "[^0-9]+", ""))


def format_two_decimals(number: Column | str) -> Column:
    """Format a number with two decimal places, preserving nulls."""
    return F.when(as_column(number).isNotNull(), F.format_string("%.2f", number))


def _parse_digits(digits: Column) -> Column:
    return F.concat(F.lit("0"), digits).try_cast("bigint")
