"""Top-down forecast of monthly units per model category.

Monthly sales are too noisy to show seasonality per category, but not at the market level. The
market total is therefore forecast from the same month in all prior years, adjusted for
year-over-year growth, and then allocated by each category's median share. Every estimate is a
weighted median over the full history: older months are down-weighted and outliers have little
effect, but no month is excluded.
"""

from collections.abc import Iterable
from itertools import accumulate
from math import exp, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, lit, posexplode, when

from starlot.functions.dates import FIRST_YEAR
from starlot.functions.sales import model_category
from starlot.operators.dedupe import current_sales
from starlot.sources.scratch import stage

# Half-lives, in months, of the decay weights for category shares and market totals.
SHARE_HALF_LIFE = 9
MARKET_HALF_LIFE = 24
# Weight of the prior that a month has no seasonal effect. Breaks the tie when two years disagree.
ORDINARY_MONTH_WEIGHT = 0.35


def month_number(year: int, month: int) -> int:
    """Return the number of months since January of year 0, as used in the `month_no` column."""
    return year * 12 + month - 1


def monthly_units(sales: DataFrame) -> DataFrame:
    """Aggregate valid current sales into `units` per `model_category` and `month_no`."""
    month_no = col("sale_year").cast("bigint") * 12 + col("sale_month") - 1
    return (
        current_sales(sales, "model_id", "sale_year", "sale_month", "units_sold")
        .filter(isnotnull("model_id") & (col("units_sold") > 0))
        .filter((col("sale_year") >= FIRST_YEAR) & col("sale_month").between(1, 12))
        .groupBy(model_category().alias("model_category"), month_no.alias("month_no"))
        .agg(F.sum("units_sold").alias("units"))
    )


def forecast_units(
    monthly_sales: DataFrame, first_month: int, months: int
) -> DataFrame:
    """Compute `forecast_units` for up to 12 months from `first_month`, using only earlier months.

    Returns one row per forecast month for every category with sales before `first_month`.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast reaches from 1 to 12 months ahead")
    history = stage(
        monthly_sales.withColumn("age", first_month - col("month_no")).filter("age > 0")
    )
    units_by_age = dict(sorted(history.groupBy("age").agg(F.sum("units")).collect()))
    shares = stage(_median_market_shares(history, units_by_age))
    (total_share,) = shares.agg(F.sum("share")).first()
    market_forecast = posexplode(
        lit(_forecast_market_units(units_by_age, months))
    ).alias("ahead", "market")
    return shares.select("*", market_forecast).select(
        "model_category",
        (col("ahead") + first_month).alias("month_no"),
        (col("share") / (total_share or 1.0) * col("market")).alias("forecast_units"),
    )


def _median_market_shares(
    history: DataFrame, units_by_age: dict[int, int]
) -> DataFrame:
    """Compute each category's weighted median market `share` since its first month of sales."""
    weights = [
        _decay_weight(age - min(units_by_age), SHARE_HALF_LIFE) for age in units_by_age
    ]
    month_lookup = history.sparkSession.createDataFrame(
        list(zip(units_by_age, units_by_age.values(), weights, accumulate(weights))),
        "age bigint, market bigint, weight double, weight_since double",
    )
    category_window = Window.partitionBy("model_category")
    # Months with no sales have no row, so find the median in descending order of share.
    cumulative_weight = F.sum("weight").over(category_window.orderBy(desc("share")))
    reaches_median = 2 * cumulative_weight >= F.max("weight_since").over(
        category_window
    )
    return (
        history.join(broadcast(month_lookup), "age")
        .withColumn("share", col("units") / col("market"))
        .withColumn("share", when(reaches_median, col("share")).otherwise(0.0))
        .groupBy("model_category")
        .agg(F.max("share").alias("share"))
    )


def _forecast_market_units(units_by_age: dict[int, int], months: int) -> list[float]:
    """Forecast monthly market units from historical totals keyed by age in months."""
    if not units_by_age:
        return [0.0] * months
    min_age = min(units_by_age)
    log_units = {age: log(units) for age, units in units_by_age.items()}
    weights = {age: _decay_weight(age - min_age, MARKET_HALF_LIFE) for age in log_units}
    # Weight each pair of months by its lower volume, so a few misdated sales cannot inflate growth.
    yoy_changes = [
        (
            log_units[age] - log_units[age + 12],
            weights[age] * min(units, units_by_age[age + 12]),
        )
        for age, units in units_by_age.items()
        if age + 12 in log_units
    ]
    monthly_growth = _weighted_median(yoy_changes or [(0.0, 1.0)]) / 12
    levels = {
        age: log_units[age] + monthly_growth * (age - min_age) for age in log_units
    }
    baseline_level = _weighted_median((levels[age], weights[age]) for age in log_units)

    def forecast_month(offset: int) -> float:
        seasonal_levels = [
            (levels[age], weights[age]) for age in log_units if (age + offset) % 12 == 0
        ]
        level = _weighted_median(
            [*seasonal_levels, (baseline_level, ORDINARY_MONTH_WEIGHT)]
        )
        return exp(level + monthly_growth * (offset + 1))

    return [forecast_month(offset) for offset in range(months)]


def _decay_weight(months: int, half_life: int) -> float:
    return 0.5 ** (months / half_life)


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    values, weights = zip(*sorted(weighted_values))
    half_weight = sum(weights) / 2
    return next(
        value
        for value, cumulative in zip(values, accumulate(weights))
        if cumulative >= half_weight
    )
