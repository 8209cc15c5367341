"""Price differences between cities, and salaries adjusted to a base city's prices.

Two cities are compared on every pair of entries with the same category and type. The mean cost ratio over those
pairs is computed without materialising them: per item, the sum of the ratios equals the sum of one city's costs times
the sum of the other's reciprocal costs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from paylens.functions.text import city_key
from paylens.operators.lookup import join_lookup
from paylens.runtime import checkpoint, shuffle_partitions

ITEM_KEYS = ["basket", "category", "item_type"]
BASKET_NAMES = ("consumer", "rent")
CITIES_PER_BLOCK = 64


def percent_difference(ratio: Column) -> Column:
    return ratio * 100 - 100


def _item_totals(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return totals per city and item, once as ``city_1`` (the numerator) and once as ``city_2`` (the denominator)."""
    reciprocal = try_divide(lit(1.0), "cost")
    totals = (
        prices.dropna(subset=["item_type", "cost"])
        .groupBy("city", *ITEM_KEYS)
        .agg(
            count("*").alias("costs"),
            F.sum("cost").alias("cost_sum"),
            count(reciprocal).alias("divisors"),
            F.sum(reciprocal).alias("reciprocal_sum"),
        )
    )
    totals = checkpoint(totals)
    left = totals.select(col("city").alias("city_1"), *ITEM_KEYS, "costs", "cost_sum")
    right = totals.select(
        col("city").alias("city_2"), *ITEM_KEYS, "divisors", "reciprocal_sum"
    )
    return left, right.filter(col("divisors") > 0)


def _basket_aggregates(*baskets: str) -> Column:
    """Build the (matches, pct_diff) aggregate for ``baskets`` over joined item totals."""
    in_baskets = col("basket").isin(*baskets)
    match_count = F.sum(when(in_baskets, col("costs") * col("divisors")))
    ratio_sum = F.sum(when(in_baskets, col("cost_sum") * col("reciprocal_sum")))
    return struct(
        match_count.alias("matches"),
        percent_difference(ratio_sum / match_count).alias("pct_diff"),
    )


def compare_cities(prices: DataFrame) -> DataFrame:
    """Compute the mean percentage difference for every ordered pair of cities, per basket and for both combined.

    The output covers every pair, so cities are hashed into blocks and the work is partitioned by block pair. Each
    block pair is joined and aggregated within one task, so matched items are never shuffled.
    """
    left, right = _item_totals(prices)
    num_cities = left.agg(approx_count_distinct("city_1")).first()[0]
    num_blocks = max(1, math.ceil(num_cities / CITIES_PER_BLOCK))
    block_keys = ["block_1", "block_2"]
    num_partitions = shuffle_partitions(prices.sparkSession)

    def replicate(
        df: DataFrame, city_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        bucketed = df.withColumn(block_col, pmod(F.hash(city_col), lit(num_blocks)))
        replicated = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return replicated.repartition(num_partitions, *block_keys)

    pairs = replicate(left, "city_1", *block_keys).join(
        replicate(right, "city_2", *reversed(block_keys)), [*block_keys, *ITEM_KEYS]
    )
    pair_stats = pairs.groupBy(*block_keys, "city_1", "city_2").agg(
        *[_basket_aggregates(name).alias(name) for name in BASKET_NAMES],
        _basket_aggregates(*BASKET_NAMES).alias("combined"),
    )
    by_basket = pair_stats.unpivot(
        ["city_1", "city_2"], [*BASKET_NAMES, "combined"], "basket", "figures"
    )
    return by_basket.select("city_1", "city_2", "basket", "figures.*").filter(
        col("matches") > 0
    )


def compare_items(prices: DataFrame, base_city: str) -> DataFrame:
    """Compare each price entry of every other city with the base city's cost for the same item."""
    items = checkpoint(
        prices.dropna(subset=["item_type"]).select(
            "city", "category", "item_type", "cost"
        )
    )
    join_keys = ["category", "item_type"]
    base_by_item = items.filter(col("city") == base_city).groupBy(*join_keys)
    base_costs = base_by_item.agg(
        collect_list(struct(col("cost").alias("reference_cost"))).alias("base_costs")
    )
    other_cities = items.filter(col("city") != base_city)
    return (
        join_lookup(other_cities, base_costs, join_keys, spread_by="city")
        .select(
            "city", *join_keys, inline("base_costs"), col("cost").alias("city_cost")
        )
        .withColumn(
            "pct_diff", percent_difference(try_divide("reference_cost", "city_cost"))
        )
    )


def price_differences(prices: DataFrame, base_city: str) -> DataFrame:
    """Return ``consumer_diff`` and ``rent_diff`` per ``city_key``: the percentage by which the base city costs more."""
    left, right = _item_totals(prices)
    matched = join_lookup(
        right, left.filter(col("city_1") == base_city), ITEM_KEYS, spread_by="city_2"
    )
    differences = [
        _basket_aggregates(name).pct_diff.alias(f"{name}_diff") for name in BASKET_NAMES
    ]
    return matched.groupBy(col("city_2").alias("city_key")).agg(*differences)


def with_price_differences(
    df: DataFrame,
    prices: DataFrame,
    base_city: str,
    location_col: str = "location",
    key: str = "employee",
) -> DataFrame:
    """Add the ``city_key`` of each row's location and its ``price_differences``, null where prices are missing."""
    differences = checkpoint(price_differences(prices, base_city.lower()))
    return join_lookup(
        df.withColumn("city_key", city_key(col(location_col))),
        differences,
        ["city_key"],
        key,
    )


def adjust_salary(salary: Column, pct_diff: Column) -> Column:
    """Return the salary with equal purchasing power in the base city, unchanged if ``pct_diff`` is null."""
    return salary * (1 + coalesce(pct_diff, lit(0.0)) / 100)
