"""Mix sources to target weights using only DataFrame operations.

Each source's documents, in a seeded random order and repeated for as many epochs as needed, form a stream of words.
The mix takes exactly the first ``target`` words of that stream, split into blocks. A binary tree then distributes each
source's block quota across the output shards: every node splits its blocks between its two children with a
multivariate hypergeometric draw. This gives the same distribution as a global shuffle of all blocks while processing
only counts. Each shard takes its own range of every source's permuted blocks and shuffles them locally.

All randomness comes from hashing the seed and the data, so results are deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    WORD_PATTERN,
    fetch_documents,
    identity_columns,
    unused_column_name,
    stored,
    text_or_empty,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_running_totals, with_row_number

# Each tree node holds an array of its sources, so larger source sets are partitioned across independent trees.
_SOURCES_PER_TREE = 256
# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 6
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_PERMUTING_PRIME = 11400714819323198549


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, identity, ``source`` and ``size`` in words. Duplicate rows are preserved."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return stored(
        documents.select("doc_id", *identity_columns(), "source", size.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    ranked_sources = with_row_number(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words.

    A budget of ``share`` times the total word count is allocated in proportion to ``weight``. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed, or dropped if every source is capped. Null is
    treated as a regular source. A source without a positive weight gets zero, and multiple weights for the same source
    are summed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stored(lookup_join(totals, weights, ["source"], "left", nulls_match=True))
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)

    # Water-filling: sources reach their caps in order of limit / weight. Each row computes the words per unit of weight
    # assuming exactly the preceding sources are capped. No row overestimates, so the maximum is the true rate.
    cumulative = with_running_totals(
        sources.filter("weight > 0"),
        [],
        [limit / weight, "source"],
        limit=limit,
        weight=weight,
    )
    budget = sources.agg(F.sum("source_size") * share).scalar()
    uncapped_weight = col("group_weight") - col("running_weight") + weight
    rate = cumulative.select(
        ((budget - col("running_limit") + limit) / uncapped_weight).alias("rate")
    ).agg(F.max("rate"))
    target = when(weight > 0, least(limit, weight * rate.scalar())).otherwise(0.0)
    return stored(sources.select("source", "source_size", target.alias("target")))


def _hash_to_uniform(*keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of a population's ``successes`` are hit by ``draws`` without replacement, seeded by ``key``.

    Uses weighted reservoir sampling over the outcomes: each replaces the current sample with its share of the
    cumulative probability, which requires only the ratio of consecutive probabilities. The truncated tails have a
    total probability below 1e-21.
    """
    mean = successes / population * draws
    radius = 5 * sqrt(least(successes, draws))
    low = greatest(lit(0), draws + successes - population, floor(mean - radius))
    high = least(successes, draws, ceil(mean + radius))

    def update_sample(acc: Column, k: Column) -> Column:
        odds = (
            acc["share"]
            * (successes - k + 1)
            * (draws - k + 1)
            / k
            / (population - successes - draws + k)
        )
        replace_prob = odds / (odds + 1)
        sample = when(_hash_to_uniform(key, k) < replace_prob, k).otherwise(acc["pick"])
        return struct(replace_prob.alias("share"), sample.alias("pick"))

    initial = struct(lit(1.0).alias("share"), low.alias("pick"))
    return when(
        low < high, aggregate(sequence(low + 1, high), initial, update_sample)["pick"]
    ).otherwise(low)


def _quota_struct(source: Column, first_block: Column, num_blocks: Column) -> Column:
    return struct(
        source.alias("source"), first_block.alias("first"), num_blocks.alias("blocks")
    )


def _build_split_steps(seed: int) -> tuple[Column, Column]:
    """Build the two expressions that split a node, which holds ``quotas`` for ``shards`` shards starting at ``shard``.

    The first computes ``needs``: the number of blocks the left child still needs before and after each source's draw.
    The second computes the two child nodes.
    """
    shard = col("shard")
    shards = col("shards")
    quotas = col("quotas")
    needs = col("needs")
    key = xxhash64(lit(seed), "tree", shard, shards)
    left_shards = ceil(shards / 2)

    def draw_from_source(acc: Column, quota: Column) -> Column:
        needed = element_at(acc["needs"], -1)
        drawn = sample_hypergeometric(
            quota["blocks"], acc["undealt"], needed, xxhash64(key, quota["source"])
        )
        remaining = acc["undealt"] - quota["blocks"]
        return struct(
            remaining.alias("undealt"),
            array_append(acc["needs"], needed - drawn).alias("needs"),
        )

    total_blocks = aggregate(
        quotas, lit(0).cast("long"), lambda acc, quota: acc + quota["blocks"]
    )
    left_blocks = least(
        total_blocks,
        floor(total_blocks * (left_shards / shards) + _hash_to_uniform(key)),
    )
    allocation = aggregate(
        quotas,
        struct(total_blocks.alias("undealt"), array(left_blocks).alias("needs")),
        draw_from_source,
    )

    def build_left_quota(quota: Column, index: Column) -> Column:
        return _quota_struct(
            quota["source"], quota["first"], needs[index] - needs[index + 1]
        )

    def build_right_quota(quota: Column, index: Column) -> Column:
        left_count = needs[index] - needs[index + 1]
        return _quota_struct(
            quota["source"], quota["first"] + left_count, quota["blocks"] - left_count
        )

    children = [
        struct(
            first_shard.alias("shard"),
            num_shards.alias("shards"),
            F.filter(
                transform(quotas, build_quota), lambda quota: quota["blocks"] > 0
            ).alias("quotas"),
        )
        for first_shard, num_shards, build_quota in [
            (shard, left_shards, build_left_quota),
            (shard + left_shards, shards - left_shards, build_right_quota),
        ]
    ]
    return allocation["needs"], array(*children)


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int = 0
) -> DataFrame:
    """Assign a ``shard`` to every ``source`` and ``block``, given each source's number of ``blocks``."""
    quotas = quotas.filter("blocks > 0").select("source", col("blocks").cast("long"))
    num_sources, num_blocks = quotas.agg(count("*"), F.sum("blocks")).first()
    num_shards = max(1, math.ceil((num_blocks or 0) / shard_blocks))
    tree_id = pmod(
        xxhash64("source"), lit(max(1, math.ceil(num_sources / _SOURCES_PER_TREE)))
    )
    zero = lit(0).cast("long")
    nodes = quotas.groupBy(tree_id.alias("tree")).agg(
        zero.alias("shard"),
        (zero + num_shards).alias("shards"),
        sort_array(
            collect_list(_quota_struct(col("source"), zero, col("blocks")))
        ).alias("quotas"),
    )
    needs, children = _build_split_steps(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("needs", needs)
            .select("tree", inline(children))
            .filter(F.size("quotas") > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("tree", "shard")

    ranges = nodes.select("shard", inline("quotas")).repartition("source", "shard")
    ranges = lookup_join(
        ranges,
        quotas.withColumnRenamed("blocks", "quota"),
        ["source"],
        nulls_match=True,
    )
    exploded = ranges.withColumn(
        "turn", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    permuted = expr(f"CAST(turn AS DECIMAL(15)) * {_PERMUTING_PRIME}BD") + xxhash64(
        lit(seed), "source"
    )
    return exploded.select(
        "source", pmod(permuted, "quota").cast("long").alias("block"), "shard"
    )


def sample_mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 8192,
    shard_blocks: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, plus one with ``taken`` zero per unsampled document.

    The result has the columns of ``sizes`` and ``targets`` plus ``turn``, the document's rank in its source's order;
    ``epoch``; ``shard`` and the zero-based ``position`` within it; and ``taken``, the number of words used. Documents
    are taken whole, except for the one per source that crosses the target. A document belongs to the block in which it
    starts, regardless of its length, and documents without words are never sampled.
    """
    targets = targets.withColumn("quota", F.round("target").cast("long"))
    sort_keys = [xxhash64(lit(seed), *IDENTITY_COLUMNS), *IDENTITY_COLUMNS]
    streams = with_running_totals(
        sizes, ["source"], sort_keys, words=col("size"), turn=lit(1)
    ).select(
        *sizes.columns,
        col("running_turn").alias("turn"),
        (col("running_words") - col("size")).alias("before"),
    )
    streams = stored(lookup_join(streams, targets, ["source"], nulls_match=True))
    is_sampled = (col("size") > 0) & (col("before") < col("quota"))

    word_offset = col("epoch") * col("source_size") + col("before")
    samples = (
        streams.filter(is_sampled)
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr("(quota - 1 - before) DIV source_size"))),
        )
        .withColumns(
            {
                "taken": least("size", col("quota") - word_offset),
                "block": floor(word_offset / block_words),
            }
        )
    )
    block_shards = assign_blocks_to_shards(
        targets.withColumn("blocks", ceil(col("quota") / block_words)),
        shard_blocks,
        seed,
    )
    sample_key = ["source", "turn", "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), *sample_key), *sample_key
    )
    sharded = lookup_join(samples, block_shards, ["source", "block"], nulls_match=True)
    sharded = sharded.withColumn("position", row_number().over(shard_window) - 1)
    unsampled = streams.filter(~is_sampled).withColumn("taken", lit(0))
    return sharded.unionByName(unsampled, allowMissingColumns=True).drop(
        "before", "quota", "block"
    )


def materialize_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the documents from :func:`sample_mix`, once per sample, partitioned by shard and sorted by position.

    Rows are unchanged and texts are never truncated: a document that crosses its source's target is included if at
    least half of it is taken.
    """
    samples = mix.filter("taken > 0 AND 2 * taken >= size").select(
        *IDENTITY_COLUMNS, "source", "shard", "position"
    )
    temp_col = unused_column_name(documents)
    sample = col(temp_col)
    sampled_docs = fetch_documents(documents, samples, temp_col, "source")
    return (
        sampled_docs.repartition(sample["shard"])
        .sortWithinPartitions(sample["shard"], sample["position"])
        .drop(temp_col)
    )
