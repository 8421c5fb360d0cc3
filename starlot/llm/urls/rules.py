"""Judge URLs by allow and block rules in Bloom filter cascades, with built-in functions alone."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from starlot.llm.common.columns import optimization_barrier, array_literal
from starlot.llm.common.tables import settle
from starlot.llm.urls.bloom_cascade import (
    MAX_BYTES,
    CascadeTooLargeError,
    build_cascade,
)
from starlot.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_ADDRESS_COLUMNS = ["host", "path"]
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all subdomains, in any case
    of A-Z, if the URL's path starts with the rule's. The longest rule that fits wins, and of
    equally long ones that with the longer host. Without one, `rule` is null and the verdict is
    `default`. That is also the result for a URL that is null or lacks "://", whose host and path
    are empty. Repeated pages get equal verdicts.

    A rule's null path is the empty one. A rule that is both allowed and blocked is blocked. Rules
    without a host, with a path that does not begin with "/" or with another verdict fit nothing.

    The filters are exact for the pages they were built from, so `pages` must not change meanwhile.
    No page is joined or shuffled, unless the rules need a cascade of over `max_cascade_bytes`. Such
    a list is too large to send to every task, and joins give the same verdicts instead.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    located = pages.withColumns({"host": _lower_ascii(host), "path": path})
    usable = _clean_rules(rules)
    candidates = _candidate_keys(usable)
    universe = located.select(explode(candidates).alias("key"))
    try:
        listed = build_cascade(usable, universe, max_cascade_bytes)
        blocked = build_cascade(
            usable.filter(col("verdict") == BLOCK), usable, max_cascade_bytes
        )
    except CascadeTooLargeError:
        return _apply_rules_with_joins(located, usable, candidates, default)

    fitting = transform(
        F.filter(candidates, lambda key: listed.holds(key)), _rank_by_specificity
    )
    verdict = when(isnull("rule"), default).when(blocked.holds(col("rule")), BLOCK)
    ruled = located.withColumn("rule", optimization_barrier(array_max(fitting)["key"]))
    return ruled.withColumn("verdict", verdict.otherwise(ALLOW))


def _apply_rules_with_joins(
    pages: DataFrame, rules: DataFrame, candidates: Column, default: str
) -> DataFrame:
    """Find the best rule of each distinct address from narrow rows, then bring it to the pages."""
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    verdicts = settle(rules.groupBy("key").agg(verdict.alias("verdict")))
    asked = settle(
        pages.select(*_ADDRESS_COLUMNS)
        .distinct()
        .withColumn("key", explode(candidates))
    )
    best = settle(
        lookup_join(asked, verdicts, "key", "inner", skewed_like=asked)
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            max_by(struct("key", "verdict"), _rank_by_specificity(col("key"))).alias(
                "best"
            )
        )
    )
    # Inside a struct, the pages' own columns cannot meet those of the join.
    rows = pages.select(*_ADDRESS_COLUMNS, struct("*").alias("row"))
    ruled = col("row").withField("rule", col("best.key"))
    judged = ruled.withField("verdict", coalesce("best.verdict", lit(default)))
    joined = lookup_join(rows, best, _ADDRESS_COLUMNS, skewed_like=rows)
    return joined.select(judged.alias("row")).select("row.*")


def _clean_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .filter((col("host") != "") & ~col("host").contains("/"))
        .filter(left("path", lit(1)).isin("", "/") & col("verdict").isin(ALLOW, BLOCK))
        .withColumn("key", concat("host", "path"))
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """The rules that would fit a page, for each number of host labels and path length in use."""
    shape = [size(split("host", r"\.")), F.length("path")]
    shapes = sorted(rules.select(*shape).distinct().collect())

    def key(labels: Column, length: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -labels)
        return concat(domain, left("path", length))

    all_labels = array_literal([labels for labels, _ in shapes], "int")
    all_lengths = array_literal([length for _, length in shapes], "int")
    return array_distinct(zip_with(all_labels, all_lengths, key))


def _rank_by_specificity(key: Column) -> Column:
    return struct(
        F.length(key), F.length(substring_index(key, "/", 1)), key.alias("key")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
