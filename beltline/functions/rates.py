"""Rate formulas over machine and capture columns, in items per minute.

The results are unrounded 32-bit floats. A missing reading or a zero divisor yields null, so that
one invalid machine cannot fail a snapshot.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_divide, try_multiply, when

from beltline.functions.numbers import divide32, f32, f64, integer_divide
from beltline.records import TICKS_PER_MINUTE

# The game's units and limits.
WORK_PER_SECOND = 600_000
SPEED_UNIT = 0.0001
BELT_ITEMS_PER_MINUTE = 1800
CATALYST_PER_MINUTE = 0.1
RESEARCH_POINTS_PER_ITEM = 3600


def cycles_per_minute(work_col: str) -> Column:
    """Return cycles per minute at normal speed, given the work per cycle in ``work_col``."""
    return divide32(60, f64(work_col) / WORK_PER_SECOND)


def with_bonus(value: Column, bonus_col: str) -> Column:
    """Increase ``value`` by the fraction in ``bonus_col``."""
    return value + value * f32(bonus_col)


def mining_rate() -> Column:
    """Return a miner's uncapped extraction rate, or 0 for an unknown miner type."""
    speed = f32(SPEED_UNIT * f64("speed") * f64("mining_speed_scale"))
    miner_type = col("miner_type")
    yield_per_cycle = (
        when(miner_type == "Water", f32(1))
        .when(
            miner_type == "Oil", f32(f64("vein_amount") * f64("oil_speed_multiplier"))
        )
        .when(miner_type == "Vein", f32("vein_count"))
    )
    rate = cycles_per_minute("mining_period") * speed * yield_per_cycle
    return when(miner_type.isin("Water", "Oil", "Vein"), rate).otherwise(f32(0))


def cap_belt_rate(
    rate: Column, is_advanced: Column, limit: int = BELT_ITEMS_PER_MINUTE
) -> Column:
    """Cap ``rate`` at one belt's throughput. Advanced miners need no belt; nulls are preserved."""
    over_limit = rate.between(limit, float("inf"))
    return when(over_limit & ~is_advanced, f32(limit)).otherwise(rate)


def assembler_speed() -> Column:
    """Return an assembler's speed relative to normal, including the speed bonus if enabled."""
    speed = col("speed")
    override = col("speed_override")
    speed_setting = when(speed >= override, speed).when(speed < override, override)
    base_speed = f32(SPEED_UNIT * f64(speed_setting))
    return when(col("force_acc_mode"), with_bonus(base_speed, "acc")).otherwise(
        base_speed
    )


def assembler_cycles() -> Column:
    """Return recipe cycles per minute. The productivity bonus adds cycles, for inputs too."""
    base_cycles = cycles_per_minute("time_spend")
    cycles = when(col("force_acc_mode"), base_cycles).otherwise(
        with_bonus(base_cycles, "inc")
    )
    return cycles * assembler_speed()


def lab_cycles() -> Column:
    """Return a lab's recipe cycles per minute, truncating its boosted speed to an integer."""

    def cycles_at_speed(speed: Column) -> Column:
        minutes_per_cycle = try_divide(f64("time_spend") / 60, 60 * f64(speed))
        return f32(try_divide(f64(1), minutes_per_cycle))

    boosted_speed = (f64("speed") * (1 + f64("acc")) + 0.1).try_cast("bigint")
    return when(col("force_acc_mode"), cycles_at_speed(boosted_speed)).otherwise(
        with_bonus(cycles_at_speed(col("speed")), "inc")
    )


def research_rate(points: Column) -> Column:
    """Return a research lab's consumption rate for an item worth ``points`` to its technology.

    Research speed cancels out except for rounding. It stays in the formula so that the results
    match the values reported by the game.
    """
    level_work = col("level_hash_needed")
    # If the product overflows 64 bits, the fractional part is far below 32-bit precision anyway.
    items_needed = coalesce(
        f32(integer_divide(try_multiply(level_work, points), RESEARCH_POINTS_PER_ITEM)),
        f32(f64(level_work) * points / RESEARCH_POINTS_PER_ITEM),
    )
    speed = f32("tech_speed")
    return divide32(divide32("hash_needed", items_needed), speed * f32(60)) * speed


def collection_rate(per_tick: Column) -> Column:
    """Return a collector's yield of one gas, net of the gas it burns for power."""
    heat = col("gas_total_heat")
    cost = col("collectors_work_cost")
    net_gain = f32(try_divide(f64("mining_speed_scale") * heat - cost, heat - cost))
    boost = when(heat > cost, net_gain).when(heat <= cost, f32(1))
    return f32(TICKS_PER_MINUTE) * per_tick * boost


def fractionation_rate() -> Column:
    """Return a fractionator's conversion rate, assuming a full input belt."""
    return f32(BELT_ITEMS_PER_MINUTE) * f32("produce_prob")


def launch_rate() -> Column:
    """Return the launch rate of an ejector or silo, with one charge and cooldown per launch."""
    work = col("charge_spend").cast("bigint") + col("cold_spend")
    return divide32(60, work) * f32(WORK_PER_SECOND)


def energy_rate(energy_per_tick: str, energy_per_item: str) -> Column:
    """Return the rate at which a generator consumes or produces items at a given power."""
    return divide32(f32(TICKS_PER_MINUTE) * f32(energy_per_tick), energy_per_item)
