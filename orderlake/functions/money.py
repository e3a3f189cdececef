"""Money and duration arithmetic.

Amounts are stored as doubles with two decimals. Sums are taken in decimal so
that a total is exact and does not depend on the order in which partitions
are added up; the total is cast back to double at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale and precision of money sums; cents are exact.
MONEY_DECIMAL = "decimal(18,2)"
MILLIS_PER_DAY = 86_400_000.0
MILLIS_PER_HOUR = 3_600_000.0


def revenue(price: Column, freight: Column) -> Column:
    """Line revenue, price plus freight; null when either is null."""
    return price + freight


def money_sum(*amounts: Column) -> Column:
    """Exact sum of one or more money columns, as a double; 0 when nothing adds.

    With several columns, each row contributes their sum, and a row where any
    of them is null adds nothing.
    """
    term = None
    for amount in amounts:
        part = amount.cast(MONEY_DECIMAL)
        term = part if term is None else term + part
    return F.coalesce(F.sum(term), F.lit(0).cast(MONEY_DECIMAL)).cast("double")


def as_utc_instant(ts: Column) -> Column:
    """A zone-free timestamp as the instant with the same reading in UTC.

    Spark turns a TIMESTAMP_NTZ into an instant through the session time
    zone wherever one is needed (``timestamp_diff`` included), which moves
    times that fall in a daylight-saving gap. Building the instant from the
    fields with an explicit UTC zone keeps the arithmetic independent of the
    session zone.
    """
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECOND"), ts), F.lit("UTC"),
    )


def ms_between(start: Column, end: Column) -> Column:
    """Signed milliseconds from ``start`` to ``end`` (zone-free timestamps),
    whatever the session time zone."""
    return F.timestamp_diff("MILLISECOND", as_utc_instant(start), as_utc_instant(end))


def exact_mean(values: Column) -> Column:
    """Mean of an integral column, summed exactly; null over no rows."""
    return F.try_divide(
        F.sum(values.cast("decimal(38,0)")).cast("double"), F.count(values).cast("double")
    )


_TOTAL_DECIMAL = "decimal(28,2)"


def items_total_dec(items: Column) -> Column:
    """Per-document revenue of an ``items`` list, as an exact decimal.

    Computed inside the row with a higher-order function, so per-order
    totals need no unnesting and no shuffle. An element with a null price or
    freight adds nothing; an empty list totals 0.
    """
    zero = F.lit(0).cast(_TOTAL_DECIMAL)

    def add(acc: Column, x: Column) -> Column:
        line = x["price"].cast(MONEY_DECIMAL) + x["freight_value"].cast(MONEY_DECIMAL)
        return (acc + F.coalesce(line, zero)).cast(_TOTAL_DECIMAL)

    return F.aggregate(items, zero, add)


def payments_total_dec(payments: Column) -> Column:
    """Per-document sum of non-null payment values, as an exact decimal."""
    zero = F.lit(0).cast(_TOTAL_DECIMAL)

    def add(acc: Column, x: Column) -> Column:
        return (acc + F.coalesce(x["payment_value"].cast(MONEY_DECIMAL), zero)).cast(
            _TOTAL_DECIMAL
        )

    return F.aggregate(payments, zero, add)


def decimal_total(values: Column) -> Column:
    """Sum of decimal per-row totals as a double; 0 over no rows."""
    return F.coalesce(F.sum(values), F.lit(0).cast(_TOTAL_DECIMAL)).cast("double")


def exact_avg(amount: Column) -> Column:
    """Mean of the non-null money values of a column; null when there are none."""
    return F.try_divide(
        F.sum(amount.cast(MONEY_DECIMAL)).cast("double"), F.count(amount).cast("double")
    )
