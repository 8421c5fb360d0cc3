"""Approximate statistics and ML jobs for revenue imputation, forecasting and dealer clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, isnull, lit, when

from starlot.learning import demand, prices, segments
from starlot.operators.dedupe import current_sales
from starlot.reports import estimates
from starlot.sources.folders import overwrite_folder
from starlot.sources.inputs import read_sales
from starlot.sources.scratch import create_workspace, stage
from starlot.star import BRANCH, DEALER, MODEL

# Priced sales whose sale_ref is a multiple of this value are held out to evaluate the price model.
HOLDOUT_EVERY = 5


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of sales, branches and dealers.

    Sketches are persisted per batch, so the cumulative estimate never rescans earlier rows.
    """
    columns = ["sale_ref", "branch_id", "dealer_id"]
    sketches = estimates.build_distinct_sketches(read_sales(spark, data_dir), columns)
    stored_sketches = overwrite_folder(sketches, create_workspace(spark) / "sketches")
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles for each model category and year.

    The 10th, 50th, 90th and 99th percentiles are observed prices with a small rank error.
    """
    return estimates.estimate_price_quantiles(read_sales(spark, data_dir))


def approx_dominant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branches, dealers and models that appear in at least 1% of all rows.

    These are the keys that skew joins and shuffles.
    """
    return estimates.find_heavy_hitters(
        read_sales(spark, data_dir), [BRANCH, DEALER, MODEL]
    )


def learned_revenue_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenue, and predict revenue for a holdout set to evaluate accuracy.

    `sale_role` distinguishes the two sets. The model is saved and reloaded before prediction.
    """
    sale_role = (
        when(isnull("revenue"), "missing")
        .when(col("sale_ref") % HOLDOUT_EVERY == 0, "holdout")
        .otherwise("training")
    )
    sales = stage(
        current_sales(
            read_sales(spark, data_dir), "sale_ref", "revenue", *prices.FEATURES
        )
        .filter((col("units_sold") > 0) & (isnull("revenue") | (col("revenue") > 0)))
        .withColumn("sale_role", sale_role)
    )
    is_training = col("sale_role") == "training"
    model_path = create_workspace(spark) / "price_model"
    prices.PriceModel(spark, model_path).fit(sales.filter(is_training))

    predictions = prices.PriceModel(spark, model_path).predict(
        sales.filter(~is_training)
    )
    return predictions.select("sale_ref", "sale_role", "revenue", "predicted_revenue")


def learned_units_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 7
) -> DataFrame:
    """Forecast six months of units sold for each model category, alongside the actuals.

    The forecast starts at the given month and is trained only on earlier sales.
    """
    monthly_units = stage(demand.monthly_units(read_sales(spark, data_dir)))
    forecast = demand.forecast_units(
        monthly_units, demand.month_number(year, month), months=6
    )
    return forecast.join(monthly_units, ["model_category", "month_no"], "left").select(
        "model_category",
        floor(col("month_no") / 12).cast("int").alias("sale_year"),
        (col("month_no") % 12 + 1).cast("int").alias("sale_month"),
        coalesce("units", lit(0)).alias("actual_units"),
        "forecast_units",
    )


def learned_dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into four segments by their sales mix across model categories.

    `centre_distance` is the distance to the cluster centroid; higher means less typical.
    """
    return segments.dealer_segments(read_sales(spark, data_dir))
