"""Name matching rules.

A rule maps each name to a plain string key, and names match when their keys are equal. These work as ordinary join
keys in hash and broadcast joins. Keys are used only for comparison; copied rows keep their original values.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, replace, rtrim

from tenantferry.functions.text import (
    ColumnOrName,
    as_column,
    casefold,
    fold,
    nfc,
    nfkc,
    strip_accents,
    to_hiragana,
)


@dataclass(frozen=True)
class Matching:
    """A matching rule. ``key`` builds a comparison key; ``like`` tests an untrimmed column against a LIKE pattern."""

    name: str
    key: Callable[[ColumnOrName], Column] = field(repr=False)
    like: Callable[[ColumnOrName, str], Column] = field(repr=False)

    def keys(self, **columns: ColumnOrName) -> list[Column]:
        """Return the comparison key for each column, aliased to its keyword."""
        return [self.key(column).alias(name) for name, column in columns.items()]


def _lower_preserving_length(column: ColumnOrName) -> Column:
    # The dotted capital I is the only letter that lowercases to two characters, which would consume two wildcards.
    return lower(replace(column, lit("İ"), lit("i")))


def _like_ignore_case(column: ColumnOrName, pattern: str) -> Column:
    return F.like(
        _lower_preserving_length(column), _lower_preserving_length(lit(pattern))
    )


FOLDED = Matching("ci", fold, _like_ignore_case)
EXACT = Matching(
    "exact", as_column, lambda column, pattern: as_column(column).like(pattern)
)


def server_collation(name: str = "CI_AS") -> Matching:
    """Build a matching rule for a database collation such as ``Latin1_General_CI_AS``.

    The suffixes control sensitivity to case (``CS`` vs. ``CI``), accents (``AS`` vs. ``AI``), character width
    (``WS``) and kana type (``KS``). ``BIN`` and ``BIN2`` are sensitive to all of them. Composed and decomposed
    accents are equal unless the collation is binary, and keys always ignore trailing spaces. Locale-specific
    rules, such as the Turkish dotless i, are not applied.
    """
    options = set(name.upper().split("_"))
    if options & {"BIN", "BIN2"}:
        return Matching(name, rtrim, EXACT.like)
    if len(options & {"CI", "CS"}) != 1 or len(options & {"AI", "AS"}) != 1:
        raise ValueError(
            f"collation {name!r} must be binary, or have one of CI and CS and one of AI and AS"
        )

    def normalize(column: ColumnOrName) -> Column:
        text = strip_accents(column) if "AI" in options else column
        text = nfc(text) if "WS" in options else nfkc(text)
        return text if "KS" in options else to_hiragana(text)

    def key(column: ColumnOrName) -> Column:
        text = rtrim(normalize(column))
        return casefold(text) if "CI" in options else text

    def like(column: ColumnOrName, pattern: str) -> Column:
        normalize_case = _lower_preserving_length if "CI" in options else as_column
        return F.like(
            normalize_case(normalize(column)), normalize_case(normalize(lit(pattern)))
        )

    return Matching(name, key, like)


def get_matching_rule(name: str) -> Matching:
    """Return the ``ci`` or ``exact`` rule. Any other name is parsed as a database collation."""
    return {FOLDED.name: FOLDED, EXACT.name: EXACT}.get(name) or server_collation(name)
