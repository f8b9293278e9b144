"""Scalar column expressions shared by the operators (all JVM-side)."""

from tabcycle.functions.scalar import (
    canonicalize,
    derive_label,
    extract_code,
    fingerprint,
    is_sentinel,
    md5_bucket,
    missing,
    parse_number,
    seeded_hash,
    to_flag,
    trunc_int,
)

__all__ = [
    "canonicalize",
    "derive_label",
    "extract_code",
    "fingerprint",
    "is_sentinel",
    "md5_bucket",
    "missing",
    "parse_number",
    "seeded_hash",
    "to_flag",
    "trunc_int",
]
