"""SQL expressions for exact arithmetic on coin amounts, which have eight decimal places."""

from __future__ import annotations

AMOUNT_TYPE = "DECIMAL(20, 8)"
TOTAL_TYPE = "DECIMAL(38, 8)"

# Spark reduces the scale when a result's precision would exceed 38, so operands use a lower precision.
_OPERAND_TYPE = "DECIMAL(34, 8)"

IS_CREDIT = "direction = 'output'"
IS_DEBIT = "direction = 'input'"


def total(amount: str, where: str | None = None) -> str:
    """Return an aggregate expression that sums an amount. Nulls are ignored and an empty sum is 0."""
    filtered_amount = amount if where is None else f"IF({where}, {amount}, NULL)"
    return total_or_zero(f"sum({filtered_amount})")


def sum_amount_array(amounts: str) -> str:
    """Return an expression that sums an array of amounts. Null elements are ignored and an empty sum is 0."""
    merge_lambda = f"(so_far, amount) -> CAST(so_far + CAST(coalesce(amount, 0) AS {_OPERAND_TYPE}) AS {_OPERAND_TYPE})"
    return f"CAST(aggregate({amounts}, CAST(0 AS {_OPERAND_TYPE}), {merge_lambda}) AS {TOTAL_TYPE})"


def total_or_zero(amount: str) -> str:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"


def difference(first: str, *others: str) -> str:
    """Subtract the other amounts from the first, preserving all eight decimal places."""
    subtraction_expr = " - ".join(
        f"CAST({operand} AS {_OPERAND_TYPE})" for operand in (first, *others)
    )
    return f"CAST({subtraction_expr} AS {TOTAL_TYPE})"


def string_to_amount(text: str) -> str:
    """Parse a decimal string of any length as an amount, rounding half to even; null if invalid or too large.

    A cast rounds ties away from zero, so the string is also parsed at scale 9. If that preserves all its
    significant digits, as it always does for a tie, the scale-9 value is rounded half to even instead.
    """

    def significant_digits(number: str) -> str:
        return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"

    scale_8 = f"try_cast({text} AS DECIMAL(22, 8))"
    scale_9 = f"try_cast({text} AS DECIMAL(22, 9))"
    is_tie = f"bround({scale_9}, 8) <> {scale_8} AND {significant_digits(text)} = {significant_digits(format_amount(scale_9))}"
    return f"try_cast(IF({is_tie}, bround({scale_9}, 8), {scale_8}) AS {AMOUNT_TYPE})"


def double_to_amount(value: str) -> str:
    """Round a floating-point value to the nearest amount; null if it is non-finite or too large."""
    return f"try_cast({value} AS {AMOUNT_TYPE})"


def format_amount(amount: str) -> str:
    """Format an amount with eight decimal places and no scientific notation, regardless of ANSI mode."""
    return f"try_cast({amount} AS STRING)"


TOTAL_RECEIVED_EXPR = total("value", IS_CREDIT)
TOTAL_SPENT_EXPR = total("value", IS_DEBIT)
BALANCE_EXPR = total("value_delta")
