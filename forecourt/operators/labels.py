"""Join a very large DataFrame to a large lookup table with low-cardinality values, without shuffling the former.

A catalogue of millions of products is too large to broadcast, but a sale needs only one of a handful of *labels* from
it, such as a pair of weights. So only the distinct keys of the rows are joined to the table. The result is dictionary
encoded and broadcast in pages (hash buckets) that store a fingerprint and a label index per key, about eight bytes in all.

The result is exact. Every key in the rows, matched or not, is used to build the pages, so all collisions are detected.
Keys whose hashes collide, that have a rare label or that exceed the page limit fall back to a regular join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize

_KEYS_PER_PAGE = 32
# Caps the broadcast at about 64 MB, or eight million keys.
_MAX_PAGES = 1 << 18
_MAX_LABELS = 127
# Below this size, shuffling the rows is faster than computing their distinct keys.
_MANY_BYTES = 32 << 20
# With dynamic allocation, the cluster may have very few cores at this point.
_MIN_TASKS = 8


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _should_use_paging(rows: DataFrame, table: DataFrame) -> bool:
    """Return whether Spark would shuffle a large input even though broadcast joins are enabled."""
    if rows.isStreaming:
        return False
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        0 <= broadcast_threshold < _estimated_bytes(table)
        and _estimated_bytes(rows) >= _MANY_BYTES
    )


def _distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys. Each task emits a key once, so with one task per core the shuffle scales with keys, not rows."""
    num_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)
    return rows.select(key).coalesce(num_tasks).distinct()


def _mark(key: str) -> Column:
    return shiftright(xxhash64(key), 32).cast("int")


def join_labels(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup_join` to a ``table`` with one row per ``key`` and low-cardinality values.

    If ``rows`` is large and the table is too large to broadcast, the keys are read eagerly in a separate pass, so
    ``rows`` must be deterministic. The rows keep their partitioning, so a downstream aggregation can reduce
    them before it shuffles.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    if not _should_use_paging(rows, table):
        return lookup_join(rows, table, [key], how)

    value_cols = [name for name in table.columns if name != key]
    label_table = table.select(key, struct(*value_cols).alias("_label"))
    key_labels = materialize(_distinct_keys(rows, key).join(label_table, key, "left"))
    label_counts = (
        key_labels.groupBy("_label").count().orderBy(desc("count")).limit(_MAX_LABELS)
    )
    labels = [row["_label"] for row in label_counts.collect()]
    num_keys = key_labels.count()
    if not num_keys:
        return lookup_join(rows, table, [key], how)
    literals = [None if label is None else struct(*map(lit, label)) for label in labels]
    label_array = array(
        *[lit(label).cast(label_table.schema["_label"].dataType) for label in literals]
    )
    label_index = coalesce(
        *[when(col("_label").eqNullSafe(label_array[i]), i) for i in range(len(labels))]
    )

    page = pmod(xxhash64(key), lit(-(-num_keys // _KEYS_PER_PAGE))).alias("_page")
    entries = key_labels.select(
        page, _mark(key).alias("_mark"), label_index.cast("tinyint").alias("_number")
    )
    pages = materialize(_build_pages(entries))

    paged = rows.select("*", page).join(broadcast(pages), "_page", "left")
    position = nullif(array_position("_marks", _mark(key)), lit(0)).cast("int")
    # The explode ensures one page search per row; Spark would inline a plain column into every filter and field.
    paged = paged.select(
        *rows.columns,
        explode(array(try_element_at("_numbers", position))).alias("_number")
    )
    resolved = paged.filter(col("_number").isNotNull()).withColumn(
        "_label", label_array[col("_number")]
    )
    if how == "inner":
        resolved = resolved.filter(col("_label").isNotNull())
    resolved = resolved.select(*rows.columns, "_label.*")
    if pages.agg(F.sum(size("_marks"))).first()[0] == num_keys:
        return resolved
    unresolved = paged.filter(col("_number").isNull()).select(*rows.columns)
    return resolved.unionByName(lookup_join(unresolved, table, [key], how))


def _build_pages(entries: DataFrame) -> DataFrame:
    """Collect each page's collision-free fingerprints (``_marks``) that have a label index, and those indexes (``_numbers``)."""
    grouped = (
        entries.filter(col("_page") < _MAX_PAGES)
        .repartition("_page")
        .groupBy("_page", "_mark")
    )
    fingerprints = grouped.agg(
        count("*").alias("keys"), F.max("_number").alias("_number")
    )
    entry_list = collect_list(struct("_mark", "_number")).alias("entries")
    pages = (
        fingerprints.filter("keys = 1 AND _number IS NOT NULL")
        .groupBy("_page")
        .agg(entry_list)
    )
    return pages.selectExpr(
        "_page", "entries._mark AS _marks", "entries._number AS _numbers"
    )
