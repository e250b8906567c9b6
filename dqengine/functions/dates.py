"""Date parsing expressions built from regular expressions and date arithmetic.

The accepted layouts fall into a few disjoint families (numeric with separators, compact digits, layouts
with a month word). A value can match at most one family, so "first layout wins" only matters inside a
family, where day-first is tried before month-first and an impossible reading (month 15) falls through to
the next one. Month words are looked up once, after folding case and composing accents, in a table of
English, French and Spanish names. Everything is a JVM-side Column expression: no Python per row and no
ANSI errors on bad input.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBR = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_FULL = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
              "november", "december")

# French and Spanish month words read as English months: word -> (month, 'abbr' or 'full').
FOREIGN_MONTH_WORDS = {
    "janvier": (1, "full"), "janv": (1, "abbr"),
    "février": (2, "full"), "févr": (2, "abbr"),
    "mars": (3, "full"),
    "avril": (4, "full"), "avr": (4, "abbr"),
    "mai": (5, "abbr"), "juin": (6, "full"),
    "juillet": (7, "full"), "juil": (7, "abbr"),
    "août": (8, "abbr"), "aout": (8, "abbr"),
    "septembre": (9, "full"), "sept": (9, "abbr"),
    "octobre": (10, "full"), "novembre": (11, "full"),
    "décembre": (12, "full"), "déc": (12, "abbr"),
    "ene": (1, "abbr"), "abr": (4, "abbr"), "ago": (8, "abbr"), "dic": (12, "abbr"),
}


def _month_words() -> dict[str, tuple[int, str]]:
    words: dict[str, tuple[int, str]] = {}
    for i, (a, f) in enumerate(zip(MONTH_ABBR, MONTH_FULL)):
        words[a] = (i + 1, "abbr")
        words[f] = (i + 1, "both" if f == a else "full")
    for w, v in FOREIGN_MONTH_WORDS.items():
        words.setdefault(w, v)
    return words


MONTH_WORDS = _month_words()
_ENGLISH_ONLY = {w: v for w, v in MONTH_WORDS.items() if w in MONTH_ABBR or w in MONTH_FULL}


def _lookup_map(words: dict, pick) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(w), F.lit(pick(v))) for w, v in words.items()))


def _canon_word(w: Column) -> Column:
    """Lower-case a month word and compose the accents it may carry as base letter + combining mark."""
    low = F.lower(w)
    return F.replace(F.replace(low, F.lit("é"), F.lit("é")), F.lit("û"), F.lit("û"))


def month_number(word: Column, kinds=("abbr", "full", "both"), english_only: bool = False) -> Column:
    """Month 1..12 of a month word whose kind is one of `kinds`, else NULL."""
    words = _ENGLISH_ONLY if english_only else MONTH_WORDS
    selected = {w: v for w, v in words.items() if v[1] in kinds or v[1] == "both"}
    return F.element_at(_lookup_map(selected, lambda v: v[0]), _canon_word(word))


def checked_date(y: Column, m: Column, d: Column) -> Column:
    """Date from integer parts; NULL unless it is a real calendar date (strict ISO parse of yyyy-MM-dd).

    Each part is referenced once, which keeps the generated code small when many layouts are tried.
    """
    iso = F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"), F.lit("-"),
                   F.lpad(d.cast("string"), 2, "0"))
    return F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")))


_W = r"[\p{L}\p{M}]+"
# Layout shapes; a value matches at most one of them.
_SHAPE_YMD = r"^\d{4}([-/])\d{1,2}\1\d{1,2}$"                 # yyyy-MM-dd, yyyy/MM/dd
_SHAPE_DMY = r"^\d{1,2}([-/.])\d{1,2}\1\d{4}$"                # dd/MM/yyyy, MM/dd/yyyy, dd-MM-yyyy, MM-dd-yyyy, d.M.yyyy, M.d.yyyy
_SHAPE_MDY2 = r"^\d{1,2}/\d{1,2}/\d{2}$"                      # M/d/yy
_SHAPE_COMPACT = r"^\d{6,8}$"                                 # yyyyMMdd
_SHAPE_D_W_Y = rf"^\d{{1,2}}([-/]){_W}\1\d{{4}}$"             # d-MMM-yyyy, d/MMM/yyyy, d-MMMM-yyyy, d/MMMM/yyyy
_SHAPE_W_D_Y = rf"^{_W}([-/])\d{{1,2}}\1\d{{4}}$"             # MMM-d-yyyy, MMM/d/yyyy, MMMM-d-yyyy
_SHAPE_W_SP = rf"^{_W}\s+\d{{1,2}},?\s+\d{{4}}$"              # MMMM d yyyy, MMM d, yyyy, MMMM d, yyyy, MMM d yyyy
_SHAPE_SP_W = rf"^\d{{1,2}}\s+{_W}\s+\d{{4}}$"                # d MMM yyyy, d MMMM yyyy
_SHAPE_W_Y = rf"^{_W}-\d{{4}}$"                               # MMM-yyyy, MMMM-yyyy (extended list)


def _nums(s: Column) -> Column:
    return F.regexp_extract_all(s, F.lit(r"(\d+)"), 1)


def _n(nums: Column, i: int) -> Column:
    return F.try_element_at(nums, F.lit(i + 1)).try_cast("int")


def parse_date(c: Column | str) -> Column:
    """Parse date text into a DATE; NULL when no layout gives a real date.

    Layouts in priority order: yyyy-MM-dd, dd/MM/yyyy, MM/dd/yyyy, yyyy/MM/dd, dd-MM-yyyy, MM-dd-yyyy,
    d-MMM-yyyy, d/MMM/yyyy, MMM-d-yyyy, MMM/d/yyyy, d-MMMM-yyyy, d/MMMM/yyyy, MMMM-d-yyyy, MMMM d yyyy,
    d MMM yyyy, d MMMM yyyy, MMM d, yyyy, MMMM d, yyyy, yyyyMMdd, d.M.yyyy, M.d.yyyy, MMM d yyyy, M/d/yy.
    Case is ignored; French and Spanish month words count as English ones. The value's shape picks its
    layout family, and only that family's parts are put in the order year, month, day.
    """
    s = F.col(c) if isinstance(c, str) else c
    return (F.when(s.rlike(_SHAPE_YMD), _reordered(s, _NUMBERS, "$1-$2-$3"))
            .when(s.rlike(_SHAPE_DMY), F.coalesce(_reordered(s, _NUMBERS, "$3-$2-$1"), _reordered(s, _NUMBERS, "$3-$1-$2")))
            .when(s.rlike(_SHAPE_D_W_Y) | s.rlike(_SHAPE_SP_W) | s.rlike(_SHAPE_W_SP), _word_date(s, month_number(_word(s))))
            .when(s.rlike(_SHAPE_COMPACT), _reordered(s, r"^(\d{4})(\d{1,2})(\d{1,2})", "$1-$2-$3"))
            .when(s.rlike(_SHAPE_W_D_Y), _word_date(s, F.when(s.contains("/"), month_number(_word(s), ("abbr",))).otherwise(month_number(_word(s)))))
            .when(s.rlike(_SHAPE_MDY2), F.coalesce(_reordered(s, r"^(\d+)/(\d+)/(69|[7-9]\d)", "19$3-$1-$2"),
                                                   _reordered(s, r"^(\d+)/(\d+)/(\d+)", "20$3-$1-$2"))))


_NUMBERS = r"^(\d+).(\d+).(\d+)"


def _reordered(s: Column, parts: str, iso: str) -> Column:
    """The date whose year-month-day text the parts of s give; NULL if it is no real date or s has other parts."""
    return F.regexp_replace(s, parts + r"(?s:.*)", iso).try_cast("date")


def _word(s: Column) -> Column:
    return F.regexp_extract(s, _W, 0)


def _word_date(s: Column, month: Column) -> Column:
    """Date from text with a month word: its first number is the day, its last the year."""
    return F.concat_ws("-", F.regexp_extract(s, r"(\d{4})", 1), F.coalesce(month.cast("string"), F.lit("0")),
                       F.regexp_extract(s, r"(\d+)", 1)).try_cast("date")


def parse_date_extended(c: Column | str) -> Column:
    """parse_date, then month-year text (MMM-yyyy or MMMM-yyyy) as the first day of that month."""
    s = F.col(c) if isinstance(c, str) else c
    first_of_month = F.concat(F.regexp_extract(s, r"(\d{4})", 1), F.lit("-"), month_number(_word(s)).cast("string"), F.lit("-1"))
    return F.coalesce(parse_date(s), F.when(s.rlike(_SHAPE_W_Y), first_of_month.try_cast("date")))


def _bind(col: Column, body) -> Column:
    """Evaluate body(s, nums) with the digit groups of s computed once.

    A one-element lambda binds the shared pieces, so the regular expression runs once per value and the
    expression stays small however many layouts refer to them.
    """
    packed = F.array(F.struct(col.alias("s"), _nums(col).alias("nums")))
    return F.when(col.isNotNull(), F.transform(packed, lambda b: body(b["s"], b["nums"]))[0])


# Lenient date-time layouts: yyyy-M-d, yyyy/M/d, d-M-yyyy, d/M/yyyy, M-d-yyyy, M/d/yyyy, then with ' H:m:s'
# (yyyy-M-d, yyyy/M/d, d/M/yyyy, d-M-yyyy) or 'T' H:m:s (yyyy-M-d); the date-time layouts also with a
# trailing UTC offset (Z, +hh:mm or +hhmm).
_DT_YEAR_FIRST = r"^\d{4}([-/])\d{1,2}\1\d{1,2}"
_DT_YEAR_LAST = r"^\d{1,2}([-/])\d{1,2}\1\d{4}"
_DT_TIME = r"\d{1,2}:\d{1,2}:\d{1,2}"
_DT_TZ = r"(Z|[+-]\d{2}:?\d{2})"
_SHAPE_DT_DATE_YF = rf"{_DT_YEAR_FIRST}$"
_SHAPE_DT_DATE_YL = rf"{_DT_YEAR_LAST}$"
_SHAPE_DT_SPACE_YF = rf"{_DT_YEAR_FIRST} {_DT_TIME}{_DT_TZ}?$"
_SHAPE_DT_SPACE_YL = rf"{_DT_YEAR_LAST} {_DT_TIME}{_DT_TZ}?$"
_SHAPE_DT_T = rf"^\d{{4}}-\d{{1,2}}-\d{{1,2}}T{_DT_TIME}{_DT_TZ}?$"
_DT_START = r"^\d{1,4}[-/]\d{1,2}[-/]\d"  # how every layout above starts


def _offset_seconds(tz: Column) -> Column:
    sign = F.when(F.substring(tz, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(tz, r"[^0-9]", "")
    hh = F.substring(digits, 1, 2).try_cast("int")
    mm = F.substring(digits, 3, 2).try_cast("int")
    return F.when((tz == "Z") | (tz == ""), F.lit(0)).otherwise(sign * (hh * 3600 + mm * 60))


def parse_datetime_lenient(c: Column | str) -> Column:
    """Parse date or date-time text with a fixed layout list (day-month before month-day) into a UTC TIMESTAMP."""
    col = F.col(c) if isinstance(c, str) else c
    # Most texts of a table are no dates; the start tells, before anything is taken apart.
    return F.when(col.rlike(_DT_START), _bind(col, _parse_datetime_bound))


def _parse_datetime_bound(s: Column, nums: Column) -> Column:
    only_date = s.rlike(_SHAPE_DT_DATE_YF) | s.rlike(_SHAPE_DT_DATE_YL)
    spaced = s.rlike(_SHAPE_DT_SPACE_YF) | s.rlike(_SHAPE_DT_SPACE_YL)
    iso_t = s.rlike(_SHAPE_DT_T)
    n0, n1, n2 = _n(nums, 0), _n(nums, 1), _n(nums, 2)
    hh, mi, ss = _n(nums, 3), _n(nums, 4), _n(nums, 5)
    year_first = F.length(F.try_element_at(nums, F.lit(1))) == 4
    day_first = checked_date(n2, n1, n0)
    ymd = checked_date(n0, n1, n2)
    day = (F.when(only_date, F.when(year_first, ymd).otherwise(F.coalesce(day_first, checked_date(n2, n0, n1))))
           .when(spaced | iso_t, F.when(year_first, ymd).otherwise(day_first)))
    has_time = spaced | iso_t
    tz = F.when(has_time, F.regexp_extract(s, _DT_TZ + "$", 1)).otherwise(F.lit(""))
    time_ok = ~has_time | (hh.between(0, 23) & mi.between(0, 59) & ss.between(0, 59))
    tz_ok = (tz == "") | (tz == "Z") | (F.regexp_replace(tz, r"[^0-9]", "").try_cast("int") <= 2359)
    secs = (F.unix_date(day).cast("long") * 86400
            + F.when(has_time, hh * 3600 + mi * 60 + ss).otherwise(F.lit(0))
            - _offset_seconds(tz))
    return F.when(day.isNotNull() & time_ok & tz_ok, F.timestamp_seconds(secs))


# Date-like tests used to decide whether a text column holds dates.
DATE_DIGITS_RE = r"\d{1,4}[/-]\d{1,2}[/-]\d{2,4}"
DATE_MONTH_RE = r"(?i)(?<![\p{L}\p{N}_])(" + "|".join(MONTH_ABBR) + r")(?![\p{L}\p{N}_])"


def has_date_digits(c: Column) -> Column:
    """Whether text holds three numbers joined by '/' or '-'."""
    return (c.contains("-") | c.contains("/")) & c.rlike(DATE_DIGITS_RE)


def has_month_word(c: Column) -> Column:
    """Whether text holds an abbreviated English month name as a word of its own."""
    return c.rlike(DATE_MONTH_RE)


def date_layout(c: Column | str) -> Column:
    """Name of the layout family a date text has: iso, numeric_day_or_month_first, two_digit_year, compact,
    day_word_year, word_day_year, word_year or other (NULL for NULL)."""
    s = F.col(c) if isinstance(c, str) else c
    return (F.when(s.isNull(), F.lit(None)).when(s.rlike(_SHAPE_YMD), "iso")
            .when(s.rlike(_SHAPE_DMY), "numeric_day_or_month_first").when(s.rlike(_SHAPE_MDY2), "two_digit_year")
            .when(s.rlike(_SHAPE_COMPACT), "compact").when(s.rlike(_SHAPE_D_W_Y) | s.rlike(_SHAPE_SP_W), "day_word_year")
            .when(s.rlike(_SHAPE_W_D_Y) | s.rlike(_SHAPE_W_SP), "word_day_year").when(s.rlike(_SHAPE_W_Y), "word_year")
            .otherwise("other"))
