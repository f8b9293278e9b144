"""Column expressions for dirty text, hashing and labels.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the feeds, compared lower-cased
# after trimming spaces.
SENTINELS = ("", "nan", "null", "none")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: Column | str) -> Column:
    """NULL, or NaN for a double column."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_sentinel(c: Column | str, tokens: Iterable[str] = SENTINELS) -> Column:
    """NULL or a sentinel token (trimmed, any case)."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(list(tokens))


def parse_number(c: Column | str) -> Column:
    """Trimmed text as a double; NULL when it does not parse (``1e3`` parses, ``5d`` does not)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def trunc_int(d: Column | str) -> Column:
    """A double truncated toward zero to an integer; NULL if out of range or NaN."""
    d = _col(d)
    return F.when(~F.isnan(d), d).try_cast("int")


def extract_code(c: Column | str) -> Column:
    """Digits after the first ``C`` followed by digits (either case), else the
    value as a number truncated toward zero, else 0."""
    c = _col(c)
    digits = F.regexp_extract(c, "[Cc]([0-9]+)", 1)
    return F.coalesce(
        F.when(digits != "", digits.try_cast("int")),
        F.when(~is_sentinel(c), trunc_int(parse_number(c))),
        F.lit(0),
    )


def canonicalize(c: Column | str, synonyms: Mapping[str, Iterable[str]], default: str) -> Column:
    """Case-insensitive synonym lookup without trimming; anything else is ``default``."""
    c = _col(c)
    expr = None
    for canon, words in synonyms.items():
        cond = F.lower(c).isin([w.lower() for w in words])
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def to_flag(c: Column | str, truthy: Iterable[str]) -> Column:
    """True when the lower-cased text is in ``truthy``; NULL is false."""
    return F.coalesce(F.lower(_col(c)).isin(list(truthy)), F.lit(False))


def derive_label(c: Column | str, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """Case-sensitive three-valued label: 1, 0 or NULL."""
    c = _col(c)
    return F.when(c.isin(list(positive)), 1).when(c.isin(list(negative)), 0).cast("int")


def fingerprint(cols: Iterable[Column | str]) -> Column:
    """Lower-case SHA-256 hex of the values joined by ``|``, NULL written as ``None``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("None")) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def md5_bucket(key: Column | str, buckets: int = 100) -> Column:
    """Stable bucket: the first 8 hex digits of md5 of the key text, modulo ``buckets``."""
    head = F.substring(F.md5(_col(key).cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets)).cast("int")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random value that depends only on the seed and the values."""
    return F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
