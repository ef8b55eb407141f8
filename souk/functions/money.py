"""Exact decimal money arithmetic.

Prices are ``decimal(10,2)`` and discounts whole percentages.  The net price
``price x (100 - discount) / 100`` is computed exactly as ``decimal(19,4)`` by
multiplying with the decimal literal 0.01 (a division would give a double), and
a line ``net x quantity`` as ``decimal(30,4)``.  Values are rounded half away
from zero only where the marketplace stores them, and ``try_cast`` turns a value
that does not fit its column into NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT_PRICE = T.DecimalType(10, 2)
LINE_TOTAL = T.DecimalType(12, 2)
REPORT_SUM = T.DecimalType(22, 2)


def cent() -> Column:
    """The exact decimal 0.01."""
    return F.lit(Decimal("0.01"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_price(price, discount_percent) -> Column:
    """Exact price after the percentage discount; NULL when the discount is NULL."""
    pct = (F.lit(100) - _col(discount_percent).cast("int")).cast(T.DecimalType(4, 0))
    return _col(price).cast(T.DecimalType(10, 2)) * pct * cent()


def exact_line(net, quantity) -> Column:
    """Exact net price times quantity."""
    return _col(net) * _col(quantity).cast(T.DecimalType(10, 0))


def to_money(c, dtype: T.DecimalType) -> Column:
    """Round half away from zero to cents; NULL when the value overflows ``dtype``."""
    return F.round(_col(c), 2).try_cast(dtype)


def percent_off(subtotal, percent, cap) -> Column:
    """Subtotal less ``percent`` of it, taking off at most ``cap`` (the subtotal when NULL).

    No floor at zero: a percentage above 100 with a large cap goes negative.
    """
    s = _col(subtotal)
    off = s * _col(percent) * cent()
    return s - F.least(off, F.coalesce(_col(cap), s))


def flat_off(subtotal, amount) -> Column:
    """Subtotal less a fixed amount, stopping at zero; caps do not apply."""
    return F.greatest(F.lit(Decimal("0.00")), _col(subtotal) - _col(amount))
