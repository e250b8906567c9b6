"""Number parsing expressions: currency text, lenient numbers and plain-number tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency codes and signs removed before a price is read.
CURRENCY_CODES = ("USD", "EUR", "GBP", "CAD", "AUD", "CHF", "JPY", "CNY", "INR", "BRL", "MXN")
CURRENCY_SIGNS = ("€", "$", "£", "¥", "₹", "₩", "₺", "₴")
FREE_WORDS = ("free", "gratuit")

PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
PLAIN_INTEGER_RE = r"^[+-]?[0-9]+$"
PLAIN_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LENIENT_NUMBER_RE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def parse_money(c: Column | str) -> Column:
    """Read a price: free words -> 0, currency codes/signs and white space removed, decimal comma handled."""
    s = _col(c)
    s = F.regexp_replace(s, "(?i)" + "|".join(FREE_WORDS), "0")
    signs = "".join("\\" + ch if ch == "$" else ch for ch in CURRENCY_SIGNS)
    s = F.regexp_replace(s, "(?i)" + "|".join(CURRENCY_CODES) + f"|[{signs}]", "")
    s = F.regexp_replace(s, r"(?U)\s", "")
    one_comma_no_dot = (_count_char(s, ",") == 1) & (_count_char(s, ".") == 0)
    s = F.when(one_comma_no_dot, F.replace(s, F.lit(","), F.lit("."))).otherwise(F.replace(s, F.lit(","), F.lit("")))
    return F.when(s.rlike(PLAIN_DECIMAL_RE), s.try_cast("double"))


def parse_number_lenient(c: Column | str) -> Column:
    """Keep digits, ',', '.', '-'; with both separators drop commas, else commas become dots; NULL if not a number."""
    s = F.regexp_replace(_col(c), r"[^0-9,.\-]", "")
    both = s.contains(",") & s.contains(".")
    s = F.when(both, F.replace(s, F.lit(","), F.lit(""))).otherwise(F.replace(s, F.lit(","), F.lit(".")))
    return F.when(s.rlike(LENIENT_NUMBER_RE), s.try_cast("double"))


def _starts_like_number(s: Column) -> Column:
    """Whether the first character is a sign, a digit or one of ',', '.', '/': a comparison that spares most texts a regular expression."""
    return (s >= "+") & (s < ":")


def is_plain_number(c: Column | str) -> Column:
    """True for text that is a plain number: optional sign, digits, decimal point, exponent."""
    s = _col(c)
    return _starts_like_number(s) & s.rlike(PLAIN_NUMBER_RE)


def is_plain_integer(c: Column | str) -> Column:
    """True for an optional sign followed by digits that fit in 64 bits."""
    s = _col(c)
    return s.rlike(PLAIN_INTEGER_RE) & s.try_cast("bigint").isNotNull()


def round_nice(x: Column | str) -> Column:
    """Display rounding: 0 decimals from 100, 1 from 10, else 2, half up; non-finite values show as 0."""
    v = _col(x).cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    a = F.abs(v)
    k = F.when(a >= 100, 1.0).when(a >= 10, 10.0).otherwise(100.0)
    return F.when(finite, F.floor(v * k + 0.5) / k).otherwise(F.lit(0.0))
