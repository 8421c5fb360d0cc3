"""Unit price model for imputing missing revenue.

Log price is modelled as the car model's median plus one small effect for each of `ADJUSTMENTS`.
Medians and clipped residuals make it robust to data entry errors. The fitted model is stored as a
few tables, so memory usage does not grow with the number of dealers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
)

from starlot.functions.sales import unit_price
from starlot.operators.joins import lookup_join
from starlot.parallel import run_in_parallel
from starlot.schemas import DOUBLE, INT, TEXT, struct_of
from starlot.sources.folders import overwrite_folder, read_folder

# Maps each adjustment to the schema of its join keys.
ADJUSTMENTS = {
    "month": struct_of(sale_year=INT, sale_month=INT),
    "order_size": struct_of(order_size=INT),
    "dealer": struct_of(dealer_id=TEXT),
}
FEATURES = ("model_id", "dealer_id", "sale_year", "sale_month", "units_sold")

# Histogram bin width for median log prices, equivalent to 0.5% of the price.
PRICE_STEP = 0.005
# Orders of this many cars or more get the same discount.
MAX_ORDER_SIZE = 8
# Log price residuals are clipped to this magnitude to limit one sale's influence on an adjustment.
MAX_RESIDUAL = 0.3
# Pseudo-count of zero-residual sales, which shrinks the adjustments for rare values toward zero.
PRIOR_SALES_COUNT = 10

_COMPONENT_KEY_SCHEMAS = {
    "overall": struct_of(),
    "model": struct_of(model_id=TEXT),
    **ADJUSTMENTS,
}


class PriceModel:
    """A price model persisted at `location`. Predictions read from storage; nothing is cached."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def fit(self, sales: DataFrame) -> None:
        """Fit and save the model on sales with positive revenue and units.

        Scans `sales` multiple times.
        """
        sales = _with_features(sales).withColumn("log_price", log(unit_price()))
        global_mean = sales.agg(avg("log_price").alias("effect"))
        self._save({"overall": global_mean, "model": _median_log_prices(sales)})

        residual = col("log_price") - col("_model")
        clipped_residual = least(
            greatest(residual, lit(-MAX_RESIDUAL)), lit(MAX_RESIDUAL)
        )
        effect = (F.sum(clipped_residual) / (count("*") + PRIOR_SALES_COUNT)).alias(
            "effect"
        )
        sales = self._with_part(sales, "model", "inner", sales)
        self._save(
            {
                name: sales.groupBy(*keys.names).agg(effect)
                for name, keys in ADJUSTMENTS.items()
            }
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_revenue`, which is null only if the training data was empty."""
        global_mean = lit(self._part("overall").first()["effect"]).cast(DOUBLE)
        df = features = _with_features(sales)
        for component in ("model", *ADJUSTMENTS):
            df = self._with_part(df, component, "left", features)
        total_adjustment = sum(
            coalesce(f"_{component}", lit(0)) for component in ADJUSTMENTS
        )
        price = exp(coalesce("_model", global_mean) + total_adjustment)
        return df.select(
            *sales.columns, (price * col("units_sold")).alias("predicted_revenue")
        )

    def _save(self, components: dict[str, DataFrame]) -> None:
        run_in_parallel(
            self.spark,
            lambda name: overwrite_folder(components[name], f"{self.location}/{name}"),
            components,
        )

    def _part(self, component: str) -> DataFrame:
        schema = struct_of(_COMPONENT_KEY_SCHEMAS[component], effect=DOUBLE)
        return read_folder(self.spark, f"{self.location}/{component}", schema)

    def _with_part(
        self, sales: DataFrame, component: str, how: str, skew_reference: DataFrame
    ) -> DataFrame:
        effects = self._part(component).withColumnRenamed("effect", f"_{component}")
        return lookup_join(
            sales,
            effects,
            _COMPONENT_KEY_SCHEMAS[component].names,
            how,
            skewed_like=skew_reference,
        )


def _median_log_prices(sales: DataFrame) -> DataFrame:
    """Compute each car model's median log price from a histogram.

    Each histogram has at most a few thousand rows, and the result is independent of row order.
    """
    price_bin = F.round(col("log_price") / PRICE_STEP).alias("step")
    histogram = sales.groupBy("model_id", price_bin).agg(count("*").alias("sales"))
    window = Window.partitionBy("model_id")
    reaches_median = 2 * F.sum("sales").over(window.orderBy("step")) >= F.sum(
        "sales"
    ).over(window)
    return (
        histogram.withColumn("reaches_half", reaches_median)
        .filter("reaches_half")
        .groupBy("model_id")
        .agg((F.min("step") * PRICE_STEP).alias("effect"))
    )


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumn("order_size", least("units_sold", lit(MAX_ORDER_SIZE)))
