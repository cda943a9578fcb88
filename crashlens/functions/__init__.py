"""Column expressions for crash labels, flags and counts."""

from crashlens.functions.labels import (
    INSURANCE_TYPES,
    SEVERE_DAMAGE_LEVELS,
    UNKNOWN_BODY_STYLES,
    UNKNOWN_ETHNICITIES,
    VALID_LICENCE_TYPES,
    alcohol_factor,
    any_column,
    casualties,
    contains,
    contains_any,
    differs,
    equals,
    insured,
    none_of,
    one_of,
    severe_damage,
    text_to_int,
)

__all__ = [
    "INSURANCE_TYPES",
    "SEVERE_DAMAGE_LEVELS",
    "UNKNOWN_BODY_STYLES",
    "UNKNOWN_ETHNICITIES",
    "VALID_LICENCE_TYPES",
    "alcohol_factor",
    "any_column",
    "casualties",
    "contains",
    "contains_any",
    "differs",
    "equals",
    "insured",
    "none_of",
    "one_of",
    "severe_damage",
    "text_to_int",
]
