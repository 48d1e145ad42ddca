"""Payment type codes and their descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type code -> description used by the staging models; anything else is 'EMPTY'.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT = "EMPTY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_type_code(payment_type: Column | str) -> Column:
    """Integer part of the raw (double) code, 0 when missing."""
    return F.coalesce(_col(payment_type).try_cast("int"), F.lit(0))


def payment_type_description(payment_type: Column | str) -> Column:
    """Description of a payment code; the code is safely cast to an integer first."""
    code = _col(payment_type).try_cast("int")
    expr = None
    for value, label in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = (F.when if expr is None else expr.when)(code == value, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_PAYMENT))
