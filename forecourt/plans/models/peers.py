"""Dealer similarity search and collaborative-filtering product recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from forecourt.operators.ballots import (
    PackedSets,
    recommend_top_items,
    build_packed_sets,
)
from forecourt.operators.circles import compute_neighborhood_votes
from forecourt.operators.joins import lookup_join, with_membership_flag
from forecourt.operators.similarity import find_most_similar
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

_DEALER_PART_KEYS = ["dealer", "part_number"]

# Popularity score of the most widely sold product, before any votes are added.
_BEST_SELLER_SCORE = 0.1


def find_nearest_peers(
    dealer_parts: DataFrame,
    peers: int = 5,
    min_similarity: float = 0.2,
    min_products: int = 20,
    exact: bool = True,
) -> DataFrame:
    """Find each dealer's nearest neighbours, given distinct (dealer, part_number) rows in ``dealer_parts``.

    Uses Jaccard similarity: the number of products both dealers sell, divided by the number that either sells.
    """
    set_members = dealer_parts.selectExpr("dealer AS id", "part_number AS item")
    return find_most_similar(
        set_members, min_similarity, peers, min_products, exact
    ).withColumnRenamed("id", "dealer")


def _compute_peer_votes(
    dealer_parts: DataFrame,
    packed_sets: PackedSets,
    advisers: int,
    min_similarity: float,
) -> DataFrame:
    peers = materialize(
        find_nearest_peers(dealer_parts, advisers, min_similarity, min_products=1)
    )
    peer_items = lookup_join(
        peers, packed_sets.sets.withColumnRenamed("id", "peer"), ["peer"]
    )
    return peer_items.selectExpr(
        "dealer AS id",
        "items",
        "binary(NULL) AS holders",
        "pow(similarity, 2) AS weight",
    )


def recommend_products(
    dealer_parts: DataFrame,
    places: int = 10,
    advisers: int = 10,
    min_similarity: float = 0.15,
    circles: int = 32,
    by_peers: bool = False,
) -> DataFrame:
    """Return the top products that each dealer in ``dealer_parts`` doesn't sell, with rank (``place``) and ``score``.

    Each dealer is assigned to up to ``circles`` neighbourhoods, one for each of its rarest products, and the
    ``advisers`` most cohesive of these vote for the products they sell. With ``by_peers``, the votes come from its
    nearest peers of at least ``min_similarity`` instead. Votes are weighted by similarity. Every dealer can vote and
    receive recommendations, however few products it sells. Product popularity breaks ties and is the fallback for
    dealers that receive no votes.
    """
    packed_sets = build_packed_sets(
        dealer_parts.select(*_DEALER_PART_KEYS).toDF("id", "item")
    )
    if by_peers:
        votes = _compute_peer_votes(dealer_parts, packed_sets, advisers, min_similarity)
    else:
        votes = compute_neighborhood_votes(packed_sets, circles, advisers)
    return recommend_top_items(votes, packed_sets, places, _BEST_SELLER_SCORE).toDF(
        "dealer", "place", "part_number", "score"
    )


def similar_dealers(
    spark: SparkSession,
    input_dir: str,
    *,
    peers: int = 5,
    min_similarity: float = 0.2,
    min_products: int = 20,
    exact: bool = True,
) -> DataFrame:
    """Find each dealer's nearest peers by the set of products sold, as a fairer benchmark than its region.

    The ``exact`` search misses no peers, but takes quadratic time among dealers that mostly sell popular products.
    The approximate search is near-linear, but its recall for such dealers drops as their number grows.
    """
    lines = Inputs(spark, input_dir).ledger.selectExpr(
        "dealernumber AS dealer", "part_number"
    )
    return find_nearest_peers(
        materialize(lines.dropna().distinct()),
        peers,
        min_similarity,
        min_products,
        exact,
    )


def recommend_parts(
    spark: SparkSession,
    input_dir: str,
    *,
    history_before: str = "2024-07-01",
    places: int = 10,
    advisers: int = 10,
    min_similarity: float = 0.15,
    circles: int = 32,
    by_peers: bool = False,
) -> DataFrame:
    """Recommend the top ``places`` products that each dealer doesn't sell yet, based on what similar dealers sell.

    Only sales dated before ``history_before`` are used. ``sold_later`` flags recommendations the dealer went on to sell.
    Each dealer is assigned to up to ``circles`` neighbourhoods, one for each of its rarest products, and the
    ``advisers`` most cohesive of these vote. This avoids pairwise comparisons, so it runs in near-linear time. With
    ``by_peers``, the votes come from its nearest peers of at least ``min_similarity``. That gives better
    recommendations, but the peer search is quadratic among dealers that mostly sell popular products.
    """
    in_history = col("calendardate") < lit(history_before).cast("date")
    dealer_parts = materialize(
        Inputs(spark, input_dir)
        .ledger.filter(col("units") > 0)
        .dropna(subset=["dealernumber", "part_number", "calendardate"])
        .groupBy(col("dealernumber").alias("dealer"), "part_number")
        .agg(bool_or(in_history).alias("before"), bool_or(~in_history).alias("after"))
    )
    recommendations = recommend_products(
        dealer_parts.filter("before").select(*_DEALER_PART_KEYS),
        places,
        advisers,
        min_similarity,
        circles,
        by_peers,
    )
    return with_membership_flag(
        recommendations, "sold_later", dealer_parts.filter("after"), _DEALER_PART_KEYS
    )
