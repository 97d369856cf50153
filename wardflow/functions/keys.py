"""Key handling: text sentinels, strict and lenient integer parsing, ids in paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the cleaning step writes for a missing key.
MISSING_KEY_TEXT = "nan"

_DIGITS = "^[0-9]+$"
_SIGNED_INTEGER = "^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stringify_key(c: Column | str, sentinel: str = MISSING_KEY_TEXT) -> Column:
    """Key as text; a null key becomes the sentinel text."""
    return F.coalesce(_col(c).cast("string"), F.lit(sentinel))


def has_key(c: Column | str, sentinel: str = MISSING_KEY_TEXT) -> Column:
    """True when a text key is present: neither null nor exactly the sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(sentinel))


def strict_long(c: Column | str, what: str = "key") -> Column:
    """Text to 64-bit integer that fails the job on anything but a base-10 integer."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(c.rlike(_SIGNED_INTEGER), c.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a base-10 integer {what}: "), c)).cast("long"))
    )


def lenient_digits_long(c: Column | str) -> Column:
    """ASCII-digit text to 64-bit integer, leading zeros dropped; anything else
    (empty, NA, two codes with a blank, overflow, null) becomes null."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("long"))


def patient_id_from_path(path: Column | str) -> Column:
    """Subject id at the first lower-case ``p`` followed by six ASCII digits."""
    found = F.regexp_extract(_col(path), "p([0-9]{6})", 1)
    return F.when(found != "", found.cast("long"))


def basename(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)
