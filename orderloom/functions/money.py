"""Exact decimal arithmetic for monetary amounts: scale 6 in events, scale 4 in tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit

EVENT_MONEY = "decimal(38,6)"
TABLE_MONEY = "decimal(19,4)"
TABLE_MONEY_SUM = "decimal(38,4)"
MONEY_LIMIT = 10**15


def to_table_money(amount: Column | str) -> Column:
    """Round an amount half up and cast it to `TABLE_MONEY`, returning null on overflow."""
    return F.round(amount, 4).try_cast(TABLE_MONEY)


def fits_table_money(amount: Column | str) -> Column:
    """Return whether an amount is non-null and fits in `TABLE_MONEY`."""
    return to_table_money(amount).isNotNull()


def money_sum(amount: Column | str, result_type: str = EVENT_MONEY) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(result_type)


def items_total(items: Column | str) -> Column:
    """Return the exact sum of quantity times unit price over an array of line items."""
    return aggregate(
        items,
        lit(0).cast(EVENT_MONEY),
        lambda total, item: total + item["quantity"] * item["pricePerItem"],
    )
