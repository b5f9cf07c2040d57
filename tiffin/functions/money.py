"""Exact money arithmetic: fees, rewards and the courier pay tiers.

Every factor is a ``Decimal`` literal, so arithmetic on decimal columns stays
exact; results are rounded once, half away from zero, when they are stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of order sales kept as the processing fee.
PROCESSING_FEE_SHARE = Decimal("0.25")
# Share of tips paid out to the courier.
COURIER_TIP_SHARE = Decimal("0.95")

# Courier pay tiers by delivery rating: (lower bound of rate, share of the
# order total, minimum pay). A delivery's tier is the last one whose bound is
# at or below its rate: below 4, 4 to below 4.5, 4.5 to below 4.9, 4.9 and up.
COURIER_TIERS: tuple[tuple[Decimal, Decimal, Decimal], ...] = (
    (Decimal("0"), Decimal("0.05"), Decimal("100")),
    (Decimal("4"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    (Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)


def money(col: Column, precision: int = 14, scale: int = 2) -> Column:
    """Round half away from zero into ``decimal(precision, scale)``."""
    return col.cast(f"decimal({precision},{scale})")


def processing_fee(total: Column, share: Decimal = PROCESSING_FEE_SHARE) -> Column:
    return total * F.lit(share)


def restaurant_reward(total: Column, bonus_payment: Column, share: Decimal = PROCESSING_FEE_SHARE) -> Column:
    """Sales less the processing fee less the bonuses customers spent."""
    return total - total * F.lit(share) - bonus_payment


def _tier_pick(rate: Column, pick: int, tiers=COURIER_TIERS) -> Column:
    """The picked value of a rate's tier; the first tier also holds every lower rate."""
    value = F.when(rate.isNotNull(), F.lit(tiers[0][pick]))
    for tier in tiers[1:]:
        value = F.when(rate.cast("decimal(10,4)") >= F.lit(tier[0]), F.lit(tier[pick])).otherwise(value)
    return value


def tier_share(rate: Column, tiers=COURIER_TIERS) -> Column:
    """Share of the order total paid for a delivery with this rating."""
    return _tier_pick(rate, 1, tiers).cast("decimal(3,2)")


def tier_floor(rate: Column, tiers=COURIER_TIERS) -> Column:
    """Minimum pay for a delivery with this rating."""
    return _tier_pick(rate, 2, tiers).cast("decimal(5,0)")


def courier_order_pay(rate: Column, order_total: Column, tiers=COURIER_TIERS) -> Column:
    """max(share x order total, floor) for one delivery, exact."""
    return F.greatest(tier_share(rate, tiers) * order_total, tier_floor(rate, tiers).cast("decimal(24,4)"))
