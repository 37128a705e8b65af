"""Column functions that parse and repair room-rental advert fields.

Each is a native expression, so a whole advert is parsed inside one
code-generated stage with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words as adverts print them: currency, "free", square metres, district
# markers, gender words and "people".
CURRENCY_WORD = " đồng"
FREE_WORD = "Miễn phí"
AREA_UNIT = " mét vuông"
DISTRICT_MARKERS = ("Quận", "Huyện")
MALE_WORD = "Nam"
FEMALE_WORD = "Nữ"
EITHER_WORD = "hoặc"
CAPACITY_NOISE = (" Nam", " hoặc", " Nữ", " người")

MISSING_PRICE = -1.0
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def read_decimal(c: Column) -> Column:
    """A signed decimal number (surrounding spaces ignored) as double, else null."""
    t = F.trim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_currency(c: Column, missing: float = MISSING_PRICE) -> Column:
    """Price text to a number: missing → sentinel, 'free' → 0, thousands commas removed."""
    cleaned = F.replace(F.replace(F.replace(c, F.lit(CURRENCY_WORD), F.lit("")), F.lit(","), F.lit("")),
                        F.lit(FREE_WORD), F.lit("0"))
    return F.when(c.isNull(), F.lit(missing)).otherwise(read_decimal(cleaned))


def rescale_rent(x: Column) -> Column:
    """Rents posted in thousands (0 < x < 1,000,000) are multiplied by 1000."""
    return F.when((x > 0) & (x < 1_000_000), x * 1000).otherwise(x)


def repair_water_price(x: Column) -> Column:
    """Three successive repairs: thousands, per-person (×6), then implausible → null."""
    a = F.when((x > 0) & (x < 1000), x * 1000).otherwise(x)
    b = F.when((a > 0) & (a <= 25_000), a * 6).otherwise(a)
    return F.when(b > 200_000, F.lit(None).cast("double")).otherwise(b)


def repair_electric_price(x: Column) -> Column:
    """Two exclusive repairs: below 1000 → ×1000; otherwise above 200,000 → null."""
    return F.when(x < 1000, x * 1000).when(x > 200_000, F.lit(None).cast("double")).otherwise(x)


def parse_area(c: Column) -> Column:
    return read_decimal(F.replace(c, F.lit(AREA_UNIT), F.lit("")))


def parse_post_date(c: Column) -> Column:
    """Day-month-year with one- or two-digit day and month; invalid dates are null."""
    return F.when(c.rlike(r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"), F.try_to_date(c, "d-M-yyyy"))


def extract_district(address: Column) -> Column:
    """Second-last comma-space piece (or the only piece) when it names a district."""
    pieces = F.split(address, ", ")
    piece = F.when(F.size(pieces) == 1, F.get(pieces, 0)).otherwise(F.try_element_at(pieces, F.lit(-2)))
    named = piece.contains(DISTRICT_MARKERS[0]) | piece.contains(DISTRICT_MARKERS[1])
    return F.when(named, piece)


def accepts_male(c: Column) -> Column:
    return F.coalesce((c.contains(MALE_WORD) | c.contains(EITHER_WORD)).cast("int"), F.lit(0))


def accepts_female(c: Column) -> Column:
    return F.coalesce((c.contains(FEMALE_WORD) | c.contains(EITHER_WORD)).cast("int"), F.lit(0))


def parse_capacity(c: Column) -> Column:
    """Digits of the last '-' or ',' piece after dropping gender words and dots; else 0."""
    t = c
    for word in CAPACITY_NOISE:
        t = F.replace(t, F.lit(word), F.lit(""))
    t = F.replace(t, F.lit("."), F.lit(""))
    last = F.regexp_extract(t, r"[^,\-]*\z", 0)
    digits = F.regexp_replace(last, "[^0-9]", "")
    value = F.when(digits != "", digits.try_cast("double"))
    return F.coalesce(F.when(c.rlike("[0-9]"), value), F.lit(0.0))
