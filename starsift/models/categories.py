"""Predict a business's category from the words in its name and reviews.

Each word votes only for its most strongly associated category. The model therefore has one row per
word rather than per (word, category) pair, and remains a distributed table at any cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from starsift.functions.text import list_labels, words
from starsift.models.holdout import FOLDS, assign_fold
from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.operators.skew import lookup_join
from starsift.plans.activity import deduplicate_posts, filter_and_normalize_ids
from starsift.sources.workspace import materialize

# Smoothing pseudo-count: the number of extra category-neutral businesses assumed for each word.
DAMPING = 2.0

# Sentinel token added to every name and text, so its counts are the document totals. In names it
# also casts a low-weight vote for the most frequent category, as a fallback when no word has signal.
_ANY_WORD = ""
_MIN_VOTE_WEIGHT = 1e-9

_TERM_KEY = ["source", "word"]


def _count_words(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each word's document frequency per business, separately for names and reviews."""
    names = (
        filter_and_normalize_ids(businesses, "business_id")
        .select("business_id", "name")
        .distinct()
    )
    sources = {"name": names, "text": deduplicate_posts(reviews, "business_id", "text")}
    documents = union_all(
        prepend_literal_columns(
            df.select("business_id", words(source).alias("words")), source=source
        )
        for source, df in sources.items()
    )
    word = explode(array_union(coalesce("words", array()), lit([_ANY_WORD])))
    return documents.withColumn("word", word).groupBy("business_id", *_TERM_KEY).count()


def _compute_term_weights(counts: DataFrame, folds: DataFrame) -> DataFrame:
    """Normalize word counts by the document count per business and source, and add the fold."""
    totals = counts.groupBy("business_id", "source").agg(F.max("count").alias("texts"))
    terms = lookup_join(
        counts, totals.join(folds, "business_id"), ["business_id", "source"]
    )
    weight = (col("count") / col("texts")).alias("weight")
    return terms.select("business_id", "fold", *_TERM_KEY, weight)


def _compute_out_of_fold_weights(terms: DataFrame, labels: DataFrame) -> DataFrame:
    """For each fold, term and category, sum the term's weights over all other folds.

    Rows with a null category hold the term's out-of-fold total across all labelled businesses.
    """
    rollup_labels = union_all([labels, labels.select("business_id").distinct()])
    oof_sums = (
        F.sum(when(col("fold") != fold, col("weight"))) for fold in range(FOLDS + 1)
    )
    return (
        lookup_join(terms, rollup_labels, "business_id")
        .groupBy(*_TERM_KEY, "category")
        .agg(array(*oof_sums).alias("weights"))
        .select(*_TERM_KEY, "category", posexplode("weights").alias("fold", "weight"))
        .filter(isnotnull("weight"))
    )


def _best_category_per_term(oof_weights: DataFrame) -> DataFrame:
    """Return the top category by lift over its prior, and its vote strength, per fold and term."""
    weight = col("weight")
    total = col("total")
    prior = col("usual")
    totals = oof_weights.filter(isnull("category")).select(
        "fold", *_TERM_KEY, weight.alias("total")
    )
    shares = oof_weights.filter(isnotnull("category")).join(
        totals, ["fold", *_TERM_KEY]
    )
    is_prior = (col("source") == "name") & (col("word") == _ANY_WORD)
    priors = shares.filter(is_prior).select(
        "fold", "category", (weight / (total + 1)).alias("usual")
    )
    lift = greatest(
        (weight - prior * total) / (total + DAMPING) / (1 - prior), lit(0.0)
    )
    strength = when(is_prior, _MIN_VOTE_WEIGHT * prior).when(
        col("word") != _ANY_WORD, lift**2
    )
    return (
        lookup_join(shares, priors, ["fold", "category"])
        .groupBy("fold", *_TERM_KEY)
        .agg(F.max(struct(strength.alias("strength"), "category")).alias("vote"))
        .select("fold", *_TERM_KEY, "vote.*")
    )


def _leave_one_out_mode(labels: DataFrame) -> DataFrame:
    """For each labelled business, return the most frequent category among the others, if any."""
    label_sets = labels.groupBy("business_id").agg(collect_set("category").alias("own"))
    # Only a business's own categories are decremented, so (largest set + 1) candidates suffice.
    top_k = (label_sets.agg(F.max(size("own"))).first()[0] or 0) + 1
    ranked = labels.groupBy("category").count().sort(desc("count"), desc("category"))
    candidates = (
        ranked.limit(top_k).agg(collect_list(struct("count", "category"))).scalar()
    )

    def subtract_own_count(candidate: Column) -> Column:
        is_own = array_contains("own", candidate["category"])
        return candidate.withField("count", candidate["count"] - is_own.cast("int"))

    best = array_max(transform("choices", subtract_own_count)).alias("best")
    modes = label_sets.withColumn("choices", candidates).select("business_id", best)
    return modes.filter("best.count > 0").select("business_id", "best.category")


def impute_categories(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict a category for each listed business, and flag whether it already has categories."""
    exploded = filter_and_normalize_ids(businesses, "business_id").select(
        "business_id", explode_outer(list_labels("categories")).alias("category")
    )
    flags = exploded.groupBy("business_id").agg(
        (count("category") > 0).alias("has_categories")
    )
    # Unlabelled businesses go in an extra fold, so their model trains on all labelled businesses.
    fold = when(col("has_categories"), assign_fold("business_id")).otherwise(FOLDS)
    counts = materialize(_count_words(businesses, reviews), "word_counts")
    terms = _compute_term_weights(counts, flags.withColumn("fold", fold))
    labels = exploded.dropna().distinct()
    oof_weights = materialize(_compute_out_of_fold_weights(terms, labels), "evidence")
    top_categories = (
        lookup_join(terms, _best_category_per_term(oof_weights), ["fold", *_TERM_KEY])
        .groupBy("business_id", "category")
        .agg(F.sum(col("weight") * col("strength")).alias("votes"))
        .groupBy("business_id")
        .agg(
            max_by("category", struct("votes", "category")).alias("predicted_category")
        )
    )
    # If all labelled businesses are in one fold they get no votes, so fall back to the mode.
    predictions = flags.join(top_categories, "business_id", "left")
    predictions = predictions.join(_leave_one_out_mode(labels), "business_id", "left")
    predicted = coalesce("predicted_category", "category")
    return predictions.withColumn("predicted_category", predicted).drop("category")
