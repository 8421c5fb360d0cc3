"""Sellers' source sales tables: twelve fields, with no sale reference or modification timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starlot.schemas import SALE_FIELDS_SCHEMA, SALE_HEADER, struct_of


def as_sale_fields(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Conform `df` to `SALE_FIELDS_SCHEMA`, accepting its column names or those in `SALE_HEADER`.

    Matching is case-insensitive, and extra columns are dropped unless listed in `also`. A missing
    column or a number that overflows its declared type raises an error.
    """
    renamed_df = df.withColumnsRenamed(dict(zip(SALE_HEADER, SALE_FIELDS_SCHEMA.names)))
    schema = struct_of(SALE_FIELDS_SCHEMA, df.select(*also).schema)
    return renamed_df.select(*schema.names).to(schema)
