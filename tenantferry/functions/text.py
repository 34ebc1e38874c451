"""Text normalization functions for names. All of them are evaluated inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    translate,
    when,
)

ColumnOrName = Column | str

# Spark has no built-in Unicode normalization function, so use the ICU library that ships with it.
_NORMALIZER = "com.ibm.icu.text.Normalizer"

# The two Japanese syllabaries, aligned character by character in Unicode order.
_HIRAGANA = "".join(map(chr, range(0x3041, 0x3097)))
_KATAKANA = "".join(map(chr, range(0x30A1, 0x30F7)))


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def fold(column: ColumnOrName) -> Column:
    """Lower case with trailing spaces cut. Leading spaces, tabs, accents and character width still count."""
    return lower(rtrim(column))


def casefold(column: ColumnOrName) -> Column:
    """Lowercase and fold variant letters: ß becomes ss, and final sigma becomes regular sigma."""
    return replace(replace(lower(column), lit("ß"), lit("ss")), lit("ς"), lit("σ"))


def _normalize(column: ColumnOrName, method: str, compatibility: bool) -> Column:
    text = as_column(column)
    has_non_ascii = octet_length(text) > length(text)
    normalized = java_method(lit(_NORMALIZER), lit(method), text, lit(compatibility))
    return when(has_non_ascii, normalized).otherwise(text)


def nfc(column: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, composing a letter and its combining accent into one character."""
    return _normalize(column, "compose", compatibility=False)


def nfkc(column: ColumnOrName) -> Column:
    """Normalize to Unicode NFKC: like NFC, but also map full-width and other compatibility forms to standard ones."""
    return _normalize(column, "compose", compatibility=True)


def strip_accents(column: ColumnOrName) -> Column:
    """Remove combining marks, so that é becomes e."""
    return regexp_replace(
        _normalize(column, "decompose", compatibility=False), r"\p{Mn}", ""
    )


def to_hiragana(column: ColumnOrName) -> Column:
    """Convert each katakana character to its hiragana equivalent."""
    return translate(column, _KATAKANA, _HIRAGANA)


def normalize_name(column: ColumnOrName) -> Column:
    """Normalize a name to NFKC and trim leading and trailing spaces and tabs."""
    return btrim(nfkc(column), lit(" \t"))
