"""Strict parsers for numeric strings, and other text helpers.

Spark's casts accept whitespace, exponents and literals such as ``NaN``. These parsers return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_int(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer."""
    return F.when(is_full_match(text, r"-?\d+"), column(text).try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return F.when(
        is_full_match(text, r"-?\d+(\.\d+)?"), column(text).try_cast("double")
    )


def parse_measure(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal as a double. The dashes and maintenance notes that monitors also send become null."""
    return F.when(is_full_match(text, r"\d+(\.\d+)?"), column(text).try_cast("double"))


def format_decimal(value: ColumnOrName) -> Column:
    """Format a double below ten million without an exponent, so it round-trips through :func:`parse_decimal`."""
    text = column(value).cast("string")
    sign, leading_digit, fraction, exponent = (
        F.regexp_extract(text, r"(-?)(\d)\.(\d+)E-(\d+)", group)
        for group in (1, 2, 3, 4)
    )
    fixed_point = F.concat(
        sign,
        F.lit("0."),
        F.repeat(F.lit("0"), exponent.try_cast("int") - 1),
        leading_digit,
        fraction,
    )
    return F.when(text.contains("E-"), fixed_point).otherwise(text)


def exceeds_byte_width(text: ColumnOrName, max_bytes: int) -> Column:
    """Check whether the text exceeds ``max_bytes`` in UTF-8. A Hangul syllable takes three bytes."""
    return F.octet_length(text) > max_bytes


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text for a URL path, escaping every byte except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def fold_spelling(text: ColumnOrName) -> Column:
    """Normalise text to NFKC, lowercase it, and collapse and trim whitespace.

    Spark has no Unicode normalisation function, so that step runs in a vectorised pandas UDF.
    """
    normalise_udf = F.pandas_udf(
        lambda texts: texts.str.normalize("NFKC").str.lower(), "string"
    )
    return F.trim(F.regexp_replace(normalise_udf(text), r"[ \t\r\n]+", " "))
