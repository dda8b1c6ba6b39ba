"""Exact decimal money arithmetic for rewards."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of an order amount: up to 14 integer digits and 4 decimals.
AMOUNT_TYPE = "decimal(18,4)"
#: Type of one reward: a tenth of an amount, exact.
REWARD_TYPE = "decimal(20,5)"
#: Type of a reward total.
TOTAL_TYPE = "decimal(30,5)"

#: The reward rate: one tenth of the order amount.
REWARD_RATE = Decimal("0.1")


def order_reward(order_sum: Column, rate: Decimal = REWARD_RATE) -> Column:
    """``order_sum * rate`` as an exact, unrounded ``decimal(20,5)``.

    ``decimal(18,4) * decimal(1,1)`` is exactly ``decimal(20,5)``: 10.2 gives
    1.02 and 0.01 gives 0.001.
    """
    return (order_sum.cast(AMOUNT_TYPE) * F.lit(rate)).cast(REWARD_TYPE)
