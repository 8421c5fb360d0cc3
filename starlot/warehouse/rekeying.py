"""Migrate a star schema to dense surrogate keys, with an atomic cutover for readers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlot.operators.joins import lookup_join
from starlot.operators.ordering import with_row_number
from starlot.parallel import run_in_parallel
from starlot.schemas import BIGINT, FACT_SALES_SCHEMA, struct_of
from starlot.sources.folders import overwrite_folder, read_folder
from starlot.sources.scratch import staging_scope
from starlot.sources.versioned import VersionedTable
from starlot.star import DIMENSIONS, FACT_TABLE, Dimension, Star

KEY_MAP_SCHEMA = struct_of(old_key=BIGINT, new_key=BIGINT)


class RekeyedStar:
    """A star schema whose five tables are published atomically.

    Joining new dimension keys to old fact keys would attribute sales to the wrong members. The
    dimensions are therefore written first to an unpublished location, and the commit that publishes
    the fact table also records which dimension release it references.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.fact = VersionedTable(spark, f"{location}/{FACT_TABLE}", FACT_SALES_SCHEMA)

    def publish(self, star: Star) -> None:
        """Rekey each dimension from 1 in natural key order and remap the fact's foreign keys.

        Orphaned foreign keys become null so they cannot reference an unrelated member.
        """
        release_id = uuid4().hex
        key_maps = run_in_parallel(
            self.spark,
            lambda dim: self._rekey(dim, star.dimensions[dim], release_id),
            DIMENSIONS,
        )
        fact = star.fact
        for dimension, key_map in zip(DIMENSIONS, key_maps):
            key = dimension.key
            mapped = lookup_join(
                fact, key_map.toDF(key, "new_key"), key, skewed_like=star.fact
            )
            fact = mapped.drop(key).withColumnRenamed("new_key", key)
        self.fact.publish(fact, release=release_id)

    def read(self) -> Star:
        """Read all five tables from the latest complete release."""
        version = self.fact.version()
        folder = self._folder(version.notes["release"])
        dimensions = {
            dim: read_folder(self.spark, f"{folder}/{dim.table}", dim.schema)
            for dim in DIMENSIONS
        }
        return Star(dimensions, self.fact.read(version.number))

    def key_map(self, dimension: Dimension) -> DataFrame:
        """Return the latest `old_key` to `new_key` mapping, for migrating downstream tables."""
        folder = self._folder(self.fact.version().notes["release"])
        return read_folder(
            self.spark, f"{folder}/key_maps/{dimension.table}", KEY_MAP_SCHEMA
        )

    @staging_scope()
    def _rekey(
        self, dimension: Dimension, members: DataFrame, release_id: str
    ) -> DataFrame:
        folder = self._folder(release_id)
        members = members.withColumnRenamed(dimension.key, "old_key")
        rekeyed = with_row_number(
            members, [dimension.natural_id, "old_key"], dimension.key
        )
        rekeyed.select(*dimension.schema.names).write.parquet(
            f"{folder}/{dimension.table}"
        )
        key_map = rekeyed.select("old_key", col(dimension.key).alias("new_key"))
        return overwrite_folder(key_map, f"{folder}/key_maps/{dimension.table}")

    def _folder(self, release_id: str) -> str:
        return f"{self.location}/releases/{release_id}"
