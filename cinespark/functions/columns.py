"""Column expressions: ids, years, text, seats and genre lists.

All are native expressions, except that :func:`record_list_names` hands lists
in unusual forms to Python.  Regular expressions use ``\\A`` and ``\\z``
anchors because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Valid ratings: 0.5 to 5.0 in steps of one half.
VALID_RATINGS = [i / 2 for i in range(1, 11)]

# Characters that count as white space in text fields: Java's ASCII \s, the
# information separators U+001C..U+001F, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
_WHITE = "\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
BLANK_PATTERN = f"\\A[{_WHITE}]*\\z"

# A seat label of the 20 x 20 hall: row letter A..T, seat 1..20, no leading zero.
SEAT_LABEL_PATTERN = "\\A[A-T]([1-9]|1[0-9]|20)\\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_id(c: ColumnOrName) -> Column:
    """A text id as bigint when it is one or more ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike("\\A[0-9]+\\z"), c.try_cast("bigint"))


def four_digit_year(c: ColumnOrName) -> Column:
    """The whole text as an int when it is exactly four ASCII digits."""
    c = _col(c)
    return F.when(c.rlike("\\A[0-9]{4}\\z"), c.cast("int"))


def year_prefix(c: ColumnOrName) -> Column:
    """The first four characters of a date text as an int, when they are digits."""
    return four_digit_year(F.substring(_col(c), 1, 4))


def last_segment(c: ColumnOrName, sep: str = ", ") -> Column:
    """Text after the last ``sep``; '' when there is none; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.instr(c, sep) > 0, F.substring_index(c, sep, -1)
    ).otherwise(F.lit(""))


def strip_and_split(c: ColumnOrName, sep: str = ", ") -> Column:
    """Remove one wrapping '/' at each end, then split on ``sep`` (kept literal)."""
    c = _col(c)
    stripped = F.regexp_replace(c, "\\A/|/\\z", "")
    return F.split(stripped, _regex_literal(sep), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def leading_int(c: ColumnOrName) -> Column:
    """The leading run of ASCII digits as an int, NULL when there is none."""
    digits = F.regexp_extract(_col(c), "\\A([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def squash_text(c: ColumnOrName) -> Column:
    """Remove every ASCII space and lowercase, so a full name becomes one token."""
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("")))


def feature_soup(*cols: ColumnOrName) -> Column:
    """Squashed values joined by single spaces; a NULL part becomes ''."""
    return F.concat_ws(" ", *[squash_text(F.coalesce(_col(c), F.lit(""))) for c in cols])


def is_blank(c: ColumnOrName) -> Column:
    """True for '' and for text made only of white space."""
    return _col(c).rlike(BLANK_PATTERN)


def valid_rating(c: ColumnOrName) -> Column:
    """True for a non-NULL rating on the half-star scale 0.5..5.0."""
    c = _col(c)
    return c.isNotNull() & c.isin(VALID_RATINGS)


def seat_list(c: ColumnOrName) -> Column:
    """Unpack a space-separated seat string into labels, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), " ", -1), "")


def pack_seats(c: ColumnOrName) -> Column:
    """Pack an array of seat labels into one space-separated string."""
    return F.array_join(_col(c), " ")


def is_seat_label(c: ColumnOrName) -> Column:
    """True for a label of the 20 x 20 hall (A..T, 1..20, no leading zero)."""
    return _col(c).rlike(SEAT_LABEL_PATTERN)


def seat_row(label: ColumnOrName) -> Column:
    """Row number of a seat label: the letter's position, A = 1."""
    return (F.ascii(_col(label)) - F.lit(64)).cast("int")


def seat_number(label: ColumnOrName) -> Column:
    """Seat number of a label: the digits after the row letter."""
    return F.substring(_col(label), 2, 3).cast("int")


def seat_label(row: ColumnOrName, number: ColumnOrName) -> Column:
    """The label of seat ``number`` in row ``row`` (1 = A)."""
    return F.concat(F.char(_col(row) + F.lit(64)), _col(number).cast("string"))


# Lists of records as most are written: no quotes, escapes or line breaks in names.
NAME = r"[^'\\\x00\n\r]*"
RECORD = r"\{'id': (?:0|[1-9][0-9]*), 'name': '%s'\}"
PLAIN_RECORD = RECORD % f"({NAME})"
PLAIN_LIST = r"\A\[(?:%s(?:, %s)*+)?\]\z" % (RECORD % NAME, RECORD % NAME)


def _literal_names(texts):
    """Names of each list-of-records literal; NULL where it is not one."""
    import ast

    import pandas as pd

    out = []
    for text in texts:
        value = None
        if text is not None:
            try:
                parsed = ast.literal_eval(text)
            except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
                parsed = None
            if isinstance(parsed, list) and all(isinstance(r, dict) for r in parsed):
                value = [None if r.get("name") is None else str(r.get("name")) for r in parsed]
        out.append(value)
    return pd.Series(out, dtype=object)


def record_list_names(c: ColumnOrName) -> Column:
    """Names of a list of ``{'id': .., 'name': ..}`` records written as a Python literal.

    '[]' gives an empty array; NULL or text that is not a list of records gives
    NULL; a record without a name contributes NULL.  Lists in the plain form
    are read by native expressions.  Only others (escapes, double quotes,
    ``None``) are handed to Python, every other row passing NULL to it.
    """
    import sys

    from pyspark import cloudpickle
    from pyspark.sql.functions import pandas_udf

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    c = _col(c)
    plain = c.rlike(PLAIN_LIST)
    read = pandas_udf(_literal_names, "array<string>")(F.when(~plain, c))
    return F.when(plain, F.regexp_extract_all(c, F.lit(PLAIN_RECORD), F.lit(1))).otherwise(read)
