"""Parsers for scraped and tracked text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Empty or only whitespace, Unicode spaces such as the no-break space included.
BLANK_TEXT = r"(?U)^[\s\p{Z}]*$"


def integer_text(c: Column) -> Column:
    """Plain integer text as a 64-bit integer; anything else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_text(c: Column) -> Column:
    """Plain decimal or integer text as a double; anything else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def shop_price(c: Column) -> Column:
    """Shop-formatted price text as a number: every digit read as one integer, in
    minor units.  '1.234,56', '1,234.56' and '1 234,56' give 1234.56; text with no
    digit gives NULL.  Signs and separators are ignored."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.try_divide(digits.try_cast("double"), F.lit(100.0))


def is_integer_one(c: Column) -> Column:
    """True for integer text equal to 1, false for other integers, else NULL."""
    return integer_text(c) == 1


def brand_line(name: Column, brand_upper: str) -> Column:
    """The word of ASCII letters, digits or underscores right after the upper-case
    brand and whitespace in a product name; NULL when absent."""
    pattern = re.escape(brand_upper) + r"\s+(\w+)"
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))


def size_cm(name: Column) -> Column:
    """The digit run before optional whitespace and 'cm', at its first place."""
    return F.nullif(F.regexp_extract(name, r"(\d+)\s*cm", 1), F.lit(""))


def clean_category(c: Column) -> Column:
    return F.when(c.rlike(BLANK_TEXT), F.lit("Uncategorized")).otherwise(c)


def price_tier(price: Column) -> Column:
    return (
        F.when(price < 5000, "Budget")
        .when(price < 20000, "Mid-Range")
        .when(price < 50000, "Premium")
        .otherwise("Luxury")
    )


def screen_part(resolution: Column, index: int) -> Column:
    """Piece ``index`` of a resolution split at every lower-case 'x', as an integer;
    NULL unless the text has an 'x'."""
    piece = F.get(F.split(resolution, "x"), index)
    return F.when(resolution.contains("x"), integer_text(piece))
