"""Lenient parsing of the text that raw feeds deliver.

Every feed column arrives as text.  These helpers turn that text into numbers
and dates with plain column expressions, so they run inside whole-stage code
generation and behave the same whether ANSI mode is on or off: text that is
not a well-formed value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal, plain or in exponent notation, with
# surrounding white space allowed.  Only ASCII '+' and '-' count as signs.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# The one spelling of not-a-number that is accepted.
NAN_TEXT = r"^\s*NaN\s*\z"
# An optionally signed plain decimal (no exponent), used for whole counts.
PLAIN_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"

# Day formats of the feeds, tried in this order; the first that names a real
# calendar day wins.  MM and dd are exactly two digits, yyyy four.
DEFAULT_DAY_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd", "dd/MM/yyyy")

_FIELD_WIDTH = {"yyyy": 4, "MM": 2, "dd": 2}


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Text to double: well-formed decimals and 'NaN' parse, anything else is NULL."""
    c = _as_column(c)
    well_formed = c.rlike(DECIMAL_TEXT) | c.rlike(NAN_TEXT)
    return F.when(well_formed, F.trim(c).try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Text to int, truncating a plain decimal toward zero.

    '2.7' gives 2, '-2.7' gives -2, '.5' gives 0; exponent notation, other
    text and values outside the 32-bit range give NULL.
    """
    c = _as_column(c)
    sign = F.regexp_extract(c, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(c, r"^\s*[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(PLAIN_DECIMAL_TEXT), whole.try_cast("int"))


def _format_regex(fmt: str) -> str:
    out, i = [], 0
    while i < len(fmt):
        for token, width in _FIELD_WIDTH.items():
            if fmt.startswith(token, i):
                out.append("[0-9]{%d}" % width)
                i += len(token)
                break
        else:
            ch = fmt[i]
            out.append("\\" + ch if not ch.isalnum() else ch)
            i += 1
    return "^" + "".join(out) + r"\z"


def _field_positions(fmt: str) -> dict[str, int]:
    """1-based start of each of yyyy, MM and dd in a fixed-width format."""
    return {token: fmt.index(token) + 1 for token in _FIELD_WIDTH}


def parse_day_with(c: Column | str, fmt: str) -> Column:
    """Parse text in one fixed-width day format; NULL unless it is a real day."""
    c = _as_column(c)
    pos = _field_positions(fmt)
    iso = F.concat_ws(
        "-",
        F.substring(c, pos["yyyy"], 4),
        F.substring(c, pos["MM"], 2),
        F.substring(c, pos["dd"], 2),
    )
    return F.when(c.rlike(_format_regex(fmt)), iso.try_cast("date"))


def parse_day(c: Column | str, formats: tuple[str, ...] = DEFAULT_DAY_FORMATS) -> Column:
    """Parse day text written in any of ``formats``; the first real day wins.

    The whole text must match, with no trimming, so '3/4/2024',
    '2024-04-03 10:00:00' and '02/30/2024' give NULL.
    """
    return F.coalesce(*[parse_day_with(c, fmt) for fmt in formats])
