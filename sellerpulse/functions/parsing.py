"""Parsing of the text the order system exports.

Every order column arrives as text.  A value that cannot be read becomes null on
its own; it never turns a whole column into text or aborts the run.  All parsing
is built from native Spark expressions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"

# A number: optional minus, digits, optionally a point and more digits.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# A whole number, possibly written with a zero fraction ("2.0").
_WHOLE = r"^(-?[0-9]+)(\.0+)?\z"
# Payment times: "YYYY-MM-DD HH:MM:SS", or "YYYY/M/D H:MM:SS" without zero padding.
_DASHED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SLASHED_TIME = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def parse_money(text: Column) -> Column:
    """Decimal(18,4) of a plain number surrounded by optional spaces, else null.

    Extra fraction digits round half away from zero; thousands separators,
    words and spreadsheet errors are unreadable.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast(MONEY_TYPE))


def parse_quantity(text: Column) -> Column:
    """Int of a whole number ("2" or "2.0"); fractions and other text are null."""
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, _WHOLE, 1)
    return F.when(trimmed.rlike(_WHOLE), whole.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Timestamp without zone of either export format; impossible dates are null."""
    dashed = text.rlike(_DASHED_TIME)
    slashed = text.rlike(_SLASHED_TIME)
    return (
        F.when(dashed, text.try_cast("timestamp_ntz"))
        .when(slashed, F.translate(text, "/", "-").try_cast("timestamp_ntz"))
    )
