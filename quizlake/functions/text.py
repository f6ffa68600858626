"""Text normalisation and PII masks, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(c)


def normalize_text(c: Column, lower: bool = True) -> Column:
    """Trim spaces and, by default, lower-case (Unicode lower case)."""
    trimmed = trim_spaces(c)
    return F.lower(trimmed) if lower else trimmed


def redact_email(c: Column) -> Column:
    """``'***@'`` plus the second ``@``-separated piece of the value.

    ``a@b@c`` gives ``***@b`` and ``a@`` gives ``***@``; a value without an
    ``@`` (or null) gives null, so the part before the first ``@`` never shows.
    """
    return F.concat(F.lit("***@"), F.get(F.split(c, "@"), 1))


def mask_phone(c: Column) -> Column:
    """``'***'`` plus the last four digits of the value; null under four digits."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= 4, F.concat(F.lit("***"), F.substring(digits, -4, 4)))


def mask_ssn(c: Column) -> Column:
    """``'***'`` plus the last four characters of a social security number."""
    return F.concat(F.lit("***"), F.right(c, F.lit(4)))


def mask_full(c: Column) -> Column:
    """Hide the value entirely; null stays null."""
    return F.when(c.isNotNull(), F.lit("***"))


# Mask expressions by name, for tag-driven masking.
MASKS = {
    "email": redact_email,
    "phone": mask_phone,
    "ssn": mask_ssn,
    "full": mask_full,
}


def mask_at_level(c: Column, level: str) -> Column:
    """Masking level of a reader: ``none`` (clear), ``partial`` or ``full``."""
    if level == "none":
        return c
    if level == "partial":
        return redact_email(c)
    if level == "full":
        return mask_full(c)
    raise ValueError(f"unknown masking level {level!r}; expected none, partial or full")
