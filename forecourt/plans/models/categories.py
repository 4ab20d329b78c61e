"""Product category prediction using naive Bayes on descriptions and part numbers.

The model is a table with one weight per token (the ``clue`` column) and category. Training is an aggregation and
inference is a join, so neither the vocabulary nor a product's descriptions have to fit in memory on one node.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sequence,
    sqrt,
    substring,
    transform,
    trim,
    upper,
    when,
)

from forecourt.operators.joins import lookup_join, with_group_totals
from forecourt.operators.sampling import uniform
from forecourt.plans.base.catalog import consolidated
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import materialize

CATEGORY_MODEL = Table("category_model", "clue string, category string, weight double")

# Token added to every product. Its weights are the log priors of the categories.
_BIAS_TOKEN = "*"
# Pseudo-count added to each token, split across categories in proportion to their priors.
_SMOOTHING = 1.0
# Keep a token if its G statistic is this many standard deviations above its mean under independence.
_MIN_SIGNIFICANCE = 3.0


def extract_tokens(catalog: DataFrame) -> DataFrame:
    """Return each product's distinct tokens: description words, positional part number bigrams and the bias token."""
    part_number = upper(trim("part_number"))
    description = upper(coalesce("part_description", lit("")))
    words = regexp_extract_all(description, lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = transform(
        sequence(lit(1), greatest(length(part_number) - 1, lit(1))),
        lambda position: concat_ws(":", position, substring(part_number, position, 2)),
    )
    token = explode(concat(lit([_BIAS_TOKEN]), words, bigrams)).alias("clue")
    return (
        catalog.filter(col("part_number").isNotNull())
        .select("part_number", token)
        .distinct()
    )


def fit_category_model(product_tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model on the products in ``labels`` (part_number, category).

    Most tokens, such as the cars that a part fits, are uninformative, and hundreds of them in a long description
    would outweigh the few informative ones. A G-test is used for feature selection to drop them.
    """
    category_counts = materialize(labels.groupBy("category").count())
    priors = category_counts.select(
        "category",
        (col("count") / category_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    degrees_of_freedom = category_counts.agg(count("*") - 1).scalar()

    observed, prior = col("count"), col("prior")
    token_counts = (
        lookup_join(product_tokens, labels, ["part_number"])
        .groupBy("clue", "category")
        .count()
    )
    g_statistic = 2 * (
        F.sum(observed * log(observed / prior)) - F.sum(observed) * log(F.sum(observed))
    )
    token_stats = with_group_totals(
        materialize(lookup_join(token_counts, priors, ["category"])),
        ["clue"],
        g=g_statistic,
    )

    is_bias = col("clue") == _BIAS_TOKEN
    is_significant = col("g") > degrees_of_freedom + _MIN_SIGNIFICANCE * sqrt(
        degrees_of_freedom * 2
    )
    # Weights are relative to a zero count, so unseen token-category pairs need no row and the model stays sparse.
    weight = when(is_bias, log(prior)).otherwise(log1p(observed / (prior * _SMOOTHING)))
    return token_stats.filter(is_bias | is_significant).select(
        "clue", "category", weight.alias("weight")
    )


def predict_categories(product_tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category`` and its posterior probability as ``confidence``."""
    scores = materialize(
        lookup_join(product_tokens, model, ["clue"])
        .groupBy("part_number", "category")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
    )
    return (
        with_group_totals(scores, ["part_number"], best=F.max("score"))
        .groupBy("part_number")
        .agg(
            F.min(when(col("score") == col("best"), col("category"))).alias(
                "predicted_category"
            ),
            F.round(1 / F.sum(exp(col("score") - col("best"))), 6).alias("confidence"),
        )
    )


def _assign_dataset_split(test_share: float) -> Column:
    is_held_out = uniform("part_number") < test_share
    return (
        when(col("category").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def classify_uncategorized_parts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = 0.2,
    retrain: bool = False,
) -> DataFrame:
    """Predict a category for every product so that missing categories can be filled in, and save the model.

    A share of the labelled products is held out as the ``test`` split to evaluate the predictions.
    An existing model in ``output_dir`` is reused unless ``retrain`` is set. Without training data no model
    is saved, and predictions are null unless a model already exists.
    """
    catalog = Inputs(spark, input_dir).catalog
    store = Store(spark, output_dir)
    products = materialize(
        consolidated(catalog).select(
            "part_number", "category", _assign_dataset_split(test_share).alias("role")
        )
    )
    product_tokens = materialize(extract_tokens(catalog))
    labels = products.filter(col("role") == "train").drop("role")
    if (retrain or not store.snapshot().has(CATEGORY_MODEL)) and not labels.isEmpty():
        store.save(CATEGORY_MODEL, fit_category_model(product_tokens, labels))
    return products.join(
        predict_categories(product_tokens, store.read(CATEGORY_MODEL)),
        "part_number",
        "left",
    )
