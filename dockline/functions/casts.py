"""Strict casts from feed text to warehouse types.

Feed values arrive as JSON numbers, booleans or text.  They are read as text
first (``variant_get(..., 'string')``) and then cast here, so that

* absent keys, JSON null and blank text become NULL,
* a value that is not a literal of the target type fails the job with a
  message naming the column, whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Boolean literals accepted for feed flags, as in PostgreSQL's boolean input.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

# Accepted spellings of the plans' is_taxable flag.
TAXABLE_TRUE = ["true", "t", "yes", "on", "1"]
TAXABLE_FALSE = ["false", "f", "no", "off", "0"]


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def _fail(what: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot cast {what}: '"), text, F.lit("'")))


def strict_int(text: Column, name: str, type_: str = "int") -> Column:
    """Integer from text: NULL for NULL or blank, job failure for non-integers.

    ``try_cast`` accepts exactly the integer literals (optional sign,
    surrounding white space) and gives NULL for anything else or an
    overflow, whatever the session's ANSI setting.
    """
    value = text.try_cast(type_)
    bad = text.isNotNull() & ~is_blank(text)
    return F.coalesce(value, F.when(bad, _fail(f"{name} to {type_}", text).cast(type_)))


def lenient_int(text: Column, type_: str = "int") -> Column:
    """Integer from text, NULL for anything that is not an integer literal."""
    return text.try_cast(type_)


def _rounded(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """(whether a text is a number that fits the type, its rounded value)."""
    exact = F.trim(text).try_cast("decimal(38,18)")
    rounded = F.round(exact, scale)
    return text.rlike(DECIMAL_TEXT) & exact.isNotNull() & (F.abs(rounded) < F.lit(10 ** (precision - scale))), rounded


def strict_decimal(text: Column, name: str, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero to ``scale`` places; strict like strict_int."""
    target = f"decimal({precision},{scale})"
    fits, rounded = _rounded(text, precision, scale)
    return (F.when(text.isNull() | is_blank(text), F.lit(None).cast(target))
            .when(fits, rounded.cast(target))
            .otherwise(_fail(f"{name} to {target}", text).cast(target)))


def strict_bool(text: Column, name: str) -> Column:
    """Boolean from a JSON boolean or a boolean word; NULL for blank."""
    word = F.lower(F.trim(text))
    return (F.when(text.isNull() | is_blank(text), F.lit(None).cast("boolean"))
            .when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False))
            .otherwise(_fail(f"{name} to boolean", text).cast("boolean")))


def taxable_flag(text: Column) -> Column:
    """The plans' is_taxable as 1, 0 or NULL; other values fail the job."""
    word = F.lower(F.trim(text))
    return (F.when(text.isNull() | is_blank(text), F.lit(None).cast("int"))
            .when(word.isin(TAXABLE_TRUE), F.lit(1))
            .when(word.isin(TAXABLE_FALSE), F.lit(0))
            .otherwise(_fail("is_taxable to int", text).cast("int")))


def usable(text: Column, type_: str) -> Column:
    """Whether the strict cast to a type accepts a text; ``type_`` is an integer type, decimal(p,s), boolean or taxable."""
    word = F.lower(F.trim(text))
    if type_.startswith("decimal"):
        fits, _ = _rounded(text, *map(int, type_[8:-1].split(",")))
    elif type_ == "boolean":
        fits = word.isin(TRUE_WORDS + FALSE_WORDS)
    elif type_ == "taxable":
        fits = word.isin(TAXABLE_TRUE + TAXABLE_FALSE)
    else:
        fits = text.try_cast(type_).isNotNull()
    return text.isNull() | is_blank(text) | F.coalesce(fits, F.lit(False))
