"""Column expressions over crash labels and counts.

Labels compare exactly: case-sensitive, untrimmed, no Unicode folding, and a
substring test is literal. Every builder returns a plain Spark ``Column`` made
of built-in expressions, so it stays inside whole-stage code generation and
Catalyst can push it into the scan.

SQL three-valued logic is kept on purpose: ``!=`` and ``NOT IN`` drop NULL,
and an OR over two columns keeps a row when either side is true even if the
other is NULL.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Damage-scale labels at level 5 or more.
SEVERE_DAMAGE_LEVELS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Proof-of-financial-responsibility phrases that mean the vehicle is insured.
INSURANCE_TYPES = (
    "PROOF OF LIABILITY INSURANCE",
    "LIABILITY INSURANCE POLICY",
    "CERTIFICATE OF SELF-INSURANCE",
    "INSURANCE BINDER",
)

# Body-style labels that carry no body style.
UNKNOWN_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED")

# Ethnicity labels that carry no ethnicity.
UNKNOWN_ETHNICITIES = ("NA", "UNKNOWN")

# Driver licence types that count as licensed.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: str | Column, label: str) -> Column:
    """Exact label match; NULL is not a match."""
    return col(c) == F.lit(label)


def differs(c: str | Column, label: str) -> Column:
    """Any label other than ``label``; NULL is dropped, as SQL ``!=`` does."""
    return col(c) != F.lit(label)


def contains(c: str | Column, text: str) -> Column:
    """Literal, case-sensitive substring test."""
    return col(c).contains(text)


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """True when the text contains at least one of the literal substrings."""
    return reduce(lambda a, b: a | b, (col(c).contains(n) for n in needles))


def any_column(predicate, *columns: str | Column) -> Column:
    """OR of ``predicate`` over sibling columns; a NULL in one never blocks another."""
    return reduce(lambda a, b: a | b, (predicate(col(c)) for c in columns))


def one_of(c: str | Column, labels: Iterable[str]) -> Column:
    """Membership in a literal list; NULL is not a member."""
    return col(c).isin(list(labels))


def none_of(c: str | Column, labels: Iterable[str]) -> Column:
    """Not one of the labels and not NULL, as SQL ``NOT IN`` does."""
    return ~col(c).isin(list(labels))


def severe_damage(scale_1: str = "VEH_DMAG_SCL_1_ID", scale_2: str = "VEH_DMAG_SCL_2_ID") -> Column:
    """Damaged at level 5 or more on either scale (three-valued)."""
    return any_column(lambda c: one_of(c, SEVERE_DAMAGE_LEVELS), scale_1, scale_2)


def insured(c: str = "FIN_RESP_TYPE_ID") -> Column:
    """The proof of financial responsibility names one of the insurance types."""
    return contains_any(c, INSURANCE_TYPES)


def alcohol_factor(factor_1: str = "CONTRIB_FACTR_1_ID", factor_2: str = "CONTRIB_FACTR_2_ID") -> Column:
    """Either contributing factor mentions ALCOHOL."""
    return any_column(lambda c: contains(c, "ALCOHOL"), factor_1, factor_2)


def casualties(injuries: str | Column = "TOT_INJRY_CNT", deaths: str | Column = "DEATH_CNT") -> Column:
    """Injuries plus deaths as a 64-bit integer; NULL if either count is NULL."""
    return col(injuries).cast("bigint") + col(deaths).cast("bigint")


def text_to_int(c: str | Column) -> Column:
    """32-bit integer denoted by the text after trimming spaces; NULL otherwise.

    Accepts an optional sign and decimal digits within range; anything else,
    including ZIP+4, letters and placeholder labels, gives NULL and never
    fails the job.
    """
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("int"))
