"""Comparing marketplace text the way the marketplace database does.

Codes, usernames, emails, SKUs and enumerated values compare equal when they
match ignoring case, accents and trailing spaces; leading spaces count.  Spark's
``UNICODE_CI_AI_RTRIM`` collation is exactly that comparison and runs inside the
JVM, so no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLIND = "UNICODE_CI_AI_RTRIM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blind(c) -> Column:
    """The value under the case-, accent- and trailing-space-blind collation."""
    return F.collate(_col(c), BLIND)


def blind_equals(c, value: str) -> Column:
    return blind(c) == F.lit(value)


def in_domain(c, domain: Iterable[str]) -> Column:
    """True when the value equals one of the domain values under the blind comparison."""
    return blind(c).isin(list(domain))


def canonical(c, domain: Iterable[str]) -> Column:
    """The domain value the text equals under the blind comparison, else NULL.

    Most texts are domain values as they stand.  These are found first, byte by
    byte, as a blind comparison costs many times more.
    """
    values = list(domain)
    out = F.when(_col(c).isin(values), _col(c))
    for v in values:
        out = out.when(blind_equals(c, v), F.lit(v))
    return out


def canonical_or_stored(c, domain: Iterable[str]) -> Column:
    """The matching domain value, or the stored text when it matches none."""
    return F.coalesce(canonical(c, domain), _col(c))


def is_blank(c) -> Column:
    """NULL, or empty once trailing spaces are removed."""
    return _col(c).isNull() | (F.rtrim(_col(c)) == F.lit(""))
