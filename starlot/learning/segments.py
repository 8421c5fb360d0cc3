"""Segment dealers by their mix of model categories using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)

from starlot.functions.sales import model_category
from starlot.operators.dedupe import current_sales
from starlot.operators.joins import lookup_join
from starlot.operators.ordering import with_row_number
from starlot.schemas import struct_of
from starlot.sources.scratch import stage

# Random seeds, tried in order until k-means produces no empty cluster.
SEEDS = range(8)


def category_mix(sales: DataFrame) -> DataFrame:
    """Aggregate current sales with positive units into `units` per dealer and model category."""
    return (
        current_sales(sales, "dealer_id", "model_id", "units_sold")
        .filter(
            isnotnull("dealer_id") & isnotnull("model_id") & (col("units_sold") > 0)
        )
        .groupBy("dealer_id", model_category().alias("model_category"))
        .agg(F.sum("units_sold").alias("units"))
    )


def dealer_segments(sales: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each dealer's `units_sold`, 1-based `segment_no` and `centre_distance`.

    A dealer's profile is its share of units per category, so clustering ignores sales volume.
    `centre_distance` is the Euclidean distance from that profile to the segment centroid.
    """
    category_units = stage(category_mix(sales))
    profiles = stage(_build_dealer_profiles(category_units))
    if profiles.isEmpty():
        predictions = profiles.withColumn("prediction", lit(0))
    else:
        predictions = _fit_kmeans(profiles, num_segments).transform(profiles)
    segment_no = (col("prediction") + 1).alias("segment_no")
    dealers = stage(predictions.select("dealer_id", "units_sold", segment_no))
    return _with_centroid_distance(dealers, category_units)


def _build_dealer_profiles(category_units: DataFrame) -> DataFrame:
    categories = category_units.select("model_category").distinct()
    categories = with_row_number(categories, ["model_category"], "slot", after=-1)
    dealers = (
        lookup_join(
            category_units, categories, "model_category", skewed_like=category_units
        )
        .groupBy("dealer_id")
        .agg(
            F.sum("units").alias("units_sold"),
            sort_array(collect_list(struct("slot", "units"))).alias("mix"),
        )
    )
    shares = transform("mix.units", lambda units: units / col("units_sold"))
    features = _sparse_vector(categories.count(), col("mix.slot"), shares)
    return dealers.select("dealer_id", "units_sold", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector via its JSON representation to keep all rows in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(column.alias(name) for name, column in fields.items()))
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, struct_of(vector=VectorUDT()))["vector"]


def _fit_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    # The block solver fails if there are fewer distinct profiles than segments.
    kmeans = KMeans(k=num_segments, initSteps=num_segments, maxIter=40, solver="row")
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(profiles)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model


def _with_centroid_distance(dealers: DataFrame, category_units: DataFrame) -> DataFrame:
    shares = lookup_join(category_units, dealers, "dealer_id").withColumn(
        "share", col("units") / col("units_sold")
    )
    segment_sizes = dealers.groupBy("segment_no").agg(count("*").alias("dealers"))
    share_sums = shares.groupBy("segment_no", "model_category").agg(
        F.sum("share").alias("summed")
    )
    centroids = stage(
        lookup_join(share_sums, segment_sizes, "segment_no").select(
            "segment_no",
            "model_category",
            (col("summed") / col("dealers")).alias("centre"),
        )
    )
    centroid = col("centre")
    squared_norms = centroids.groupBy("segment_no").agg(
        F.sum(centroid**2).alias("whole_centre")
    )
    dealer_sums = (
        lookup_join(shares, centroids, ["segment_no", "model_category"])
        .groupBy(*dealers.columns)
        .agg(
            F.sum((col("share") - centroid) ** 2).alias("where_sold"),
            F.sum(centroid**2).alias("centre_where_sold"),
        )
    )
    # A dealer's share is zero in categories it never sold, so each adds the squared centroid value.
    unsold_squared_distance = greatest(
        col("whole_centre") - col("centre_where_sold"), lit(0.0)
    )
    distance = sqrt(col("where_sold") + unsold_squared_distance).alias(
        "centre_distance"
    )
    return lookup_join(dealer_sums, squared_norms, "segment_no").select(
        *dealers.columns, distance
    )
