"""Exact decimal sums, even when the total or an intermediate sum overflows the decimal type."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, pmod, substr, when


def split_amount(amount: Column) -> dict[str, Column]:
    """Split an amount into a ``whole`` part and a non-negative ``fraction``, each with spare precision for summing."""
    return {"whole": floor(amount), "fraction": pmod(amount, lit(1))}


def format_total(whole_sum: Column, fraction_sum: Column) -> Column:
    """Combine the summed whole and fractional parts into a string, since adding them as decimals would round."""
    whole = whole_sum + floor(fraction_sum)
    fraction = pmod(fraction_sum, lit(1))

    def format_decimal(sign: str, int_part: Column, frac_part: Column) -> Column:
        return concat(
            lit(sign),
            int_part.cast("string"),
            substr((1 + frac_part).cast("string"), lit(2)),
        )

    return when(
        (whole < 0) & (fraction > 0), format_decimal("-", -whole - 1, 1 - fraction)
    ).otherwise(format_decimal("", whole, fraction))
