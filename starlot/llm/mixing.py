"""Mix sources to target weights by systematic sampling.

Within a source, the cumulative sum of expected copies, shifted by one random offset, gives each
document an interval. A document is sampled once per integer in its interval, so it gets its
expected number of copies rounded down or up. Documents are sorted by size, which keeps a source's
sampled size within one document's size of the target for any offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    md5,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from starlot.llm.common.columns import word_count
from starlot.llm.common.tables import filter_by_keys, settle
from starlot.operators.joins import join_null_safe, lookup_join
from starlot.operators.ordering import with_row_number
from starlot.sources.scratch import stage

# A row with more copies than this is replicated by multiple tasks.
COPIES_PER_CHUNK = 1024

# Prefix sums use decimals: with doubles, rounding error in a large source could add a copy.
_COPIES, _RANK = "decimal(20,12)", "decimal(16,0)"


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of `doc_sizes` (`doc_id`, `source`, `size`).

    `total` (default: the sum of all sizes) is allocated in proportion to the `weight` of each
    `source` in `weights`. Targets are capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources by weight. Returns one row per input row, with the
    three input columns, the source's `source_size` and `target`, and the row's `copies`.

    A null source is treated as its own source, and a null size as zero. Sources with no positive
    weight or with zero size are not sampled. Duplicate weights for a source are summed. Duplicate
    rows count as separate documents. The plan is deterministic for the same rows and seed.
    """
    if max_epochs <= 0 or (total is not None and total < 0):
        raise ValueError("max_epochs must be positive and total must not be negative")
    size = coalesce(col("size").cast("bigint"), lit(0)).alias("size")
    rows = doc_sizes.select(
        "doc_id", "source", size, spark_partition_id().alias("origin")
    )
    # Range partitioning splits a skewed source, and `origin` lets it split duplicate rows too.
    numbered = with_row_number(rows, ["source", "size", "doc_id", "origin"], "number")
    sources = _with_targets(_join_source_weights(numbered, weights), total, max_epochs)

    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(_COPIES)
    offset = (pmod(xxhash64("source", lit(seed)), 10**9) / 10**9).cast(_COPIES)

    def cumulative_copies(num_docs: Column) -> Column:
        # Every document in a source has `rate` expected copies, so the prefix sum is a product.
        return floor(num_docs.cast(_RANK) * rate + offset).cast("bigint")

    rank_in_source = col("number") - col("first_number")
    copies = cumulative_copies(rank_in_source + 1) - cumulative_copies(rank_in_source)
    return lookup_join(
        numbered, sources, "source", skewed_like=numbered, null_safe=True
    ).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` unchanged according to `plan_mix`, using word count as size.

    The plan is computed from three narrow columns, and the texts are shuffled once to join with it.
    Identical rows are deduplicated before that shuffle and their copy counts summed. Very large
    counts are split into chunks and distributed across tasks.
    """
    fingerprint = md5(to_json(struct("*")))
    row_key = struct(col("doc_id").alias("id"), fingerprint.alias("row")).alias(
        "doc_id"
    )
    doc_sizes = stage(docs.select(row_key, "source", word_count().alias("size")))
    plan = plan_mix(doc_sizes, weights, total, max_epochs, seed)
    copies = col("copies")
    copy_counts = settle(
        plan.filter(copies > 0).groupBy("doc_id").agg(F.sum(copies).alias("copies"))
    )
    regular = copy_counts.filter(copies <= COPIES_PER_CHUNK)
    skewed = copy_counts.filter(copies > COPIES_PER_CHUNK)
    rows = docs.select(row_key, struct("*").alias("row"))
    with_copies = rows.dropDuplicates(["doc_id"]).join(regular, "doc_id")
    if not skewed.isEmpty():
        with_copies = with_copies.unionByName(_split_copies_into_chunks(rows, skewed))
    return with_copies.select("row", explode(sequence(lit(1), copies))).select("row.*")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return sources.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def _split_copies_into_chunks(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each sampled row once per chunk of its `copies`, repartitioned across all tasks."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK))
    return (
        filter_by_keys(rows, copy_counts.select("doc_id"))
        .dropDuplicates(["doc_id"])
        .join(copy_counts, "doc_id")
        .withColumn("start", explode(chunk_starts))
        .repartition(num_partitions, "doc_id", "start")
        .withColumn(
            "copies", least(col("copies") - col("start"), lit(COPIES_PER_CHUNK))
        )
        .drop("start")
    )


def _join_source_weights(numbered: DataFrame, weights: DataFrame) -> DataFrame:
    sources = numbered.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("number").alias("first_number")
    )
    weight = F.sum(col("weight").cast("double")).alias("weight")
    source_weights = weights.filter(col("weight") > 0).groupBy("source").agg(weight)
    return stage(join_null_safe(sources, source_weights, ["source"], "left"))


def _with_targets(
    sources: DataFrame, total: float | None, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: raise the target per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if uncapped_weight is None:
            break
        next_level = (
            (corpus_size if total is None else total) - capped_size
        ) / uncapped_weight
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(level * coalesce("weight", lit(0)), cap))
