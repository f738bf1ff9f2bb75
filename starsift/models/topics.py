"""Topic modeling of review and tip text using LDA, with one document per business."""

import math

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expm1,
    flatten,
    floor,
    lit,
    log1p,
    log2,
    max_by,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from starsift.functions.text import words
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join, with_group_totals
from starsift.plans.activity import deduplicate_posts, filter_and_normalize_ids
from starsift.schemas import NULL_PLACEHOLDER
from starsift.session import shuffle_partitions
from starsift.sources.workspace import materialize

# Vocabulary words are hashed into terms to bound the size of the model and of each document.
MAX_TERMS = 2**17
# Keep a word only if its document frequency is below this fraction of the frequency expected by
# chance. This filters out stop words in any language.
MAX_DOC_FREQUENCY_RATIO = 0.75
TEXT_BYTES_PER_TASK = 2**24
# Salt buckets are smaller than the target task size, since several may hash to the same task.
PARTITIONS_PER_TASK = 8
INITIAL_ITERATIONS = 8
TOP_WORDS = 8
SEED = 1


def _union_posts(sources: list[DataFrame], *columns: str) -> DataFrame:
    posts = union_all(
        deduplicate_posts(df, "business_id", "text", *columns) for df in sources
    )
    return posts.dropna(subset=["business_id"])


def _text_sizes(sources: list[DataFrame]) -> DataFrame:
    """Return total text bytes per business, including duplicates to avoid shuffling the text."""
    texts = union_all(df.select("business_id", "text") for df in sources)
    size = F.sum(octet_length("text")).alias("size")
    return (
        filter_and_normalize_ids(texts, "business_id").groupBy("business_id").agg(size)
    )


def _count_words(posts: DataFrame, *keys: str) -> DataFrame:
    tokens = posts.select(*keys, explode(words("text")).alias("word"))
    return tokens.groupBy(*keys, "word").agg(F.count("*").alias("uses"))


def _word_uses(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Count word occurrences per business across deduplicated posts.

    Spark sizes tasks by compressed input, but the counts need many times that in memory. The task
    count is therefore derived from the text size, and businesses with a lot of text are salted
    across several partitions.
    """
    sources = [df.filter(col("text") != NULL_PLACEHOLDER) for df in (reviews, tips)]
    sizes = materialize(_text_sizes(sources), "text_sizes")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= TEXT_BYTES_PER_TASK:
        return _count_words(_union_posts(sources), "business_id")

    num_tasks = max(
        shuffle_partitions(reviews.sparkSession),
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
    )
    num_salts = ceil(col("size") * PARTITIONS_PER_TASK / TEXT_BYTES_PER_TASK).alias(
        "parts"
    )
    hot_keys = materialize(
        sizes.select("business_id", num_salts).filter("parts > 1"), "busy_businesses"
    )
    salted = (
        lookup_join(_union_posts(sources, "date"), hot_keys, "business_id", "left")
        .withColumn("part", pmod(xxhash64("date", "text"), coalesce("parts", lit(1))))
        .repartition(num_tasks, "business_id", "part")
    )
    return (
        _count_words(salted, "business_id", "part")
        .repartition(num_tasks, "business_id", "word")
        .groupBy("business_id", "word")
        .agg(F.sum("uses").alias("uses"))
    )


def _expected_doc_frequency(word_counts: DataFrame, count: Column) -> Column:
    """Estimate the document frequency of a word with ``count`` randomly distributed occurrences."""
    doc_lengths = word_counts.groupBy("business_id").agg(F.sum("uses").alias("length"))
    # Bucket businesses by log2 of their word count, so at most 64 rows are collected.
    length_bucket = floor(log2("length"))
    buckets = (
        doc_lengths.groupBy(length_bucket).agg(F.count("*"), avg("length")).collect()
    )
    total_words = sum(num_docs * length for _, num_docs, length in buckets)
    expected = (
        num_docs * -expm1(-count * (length / total_words))
        for _, num_docs, length in buckets
    )
    return sum(expected, lit(0.0))


def _vocabulary(word_counts: DataFrame, max_terms: int) -> DataFrame:
    """Map each informative word to its term name, the most frequent such word in its hash bucket."""
    informative_words = (
        word_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.count("*").alias("reach"))
        .filter(
            col("reach")
            < MAX_DOC_FREQUENCY_RATIO
            * _expected_doc_frequency(word_counts, col("uses"))
        )
        .withColumn("term", pmod(F.hash("word"), max_terms))
    )
    named = with_group_totals(
        informative_words, ["term"], name=max_by("word", struct("uses", "word"))
    )
    return named.select("word", "name")


def _build_documents(word_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a term list per business, with log-scaled term frequencies so no business dominates."""
    repeated_terms = array_repeat("name", ceil(log1p(F.sum("uses"))).cast("int"))
    return (
        lookup_join(word_counts, vocabulary, "word")
        .groupBy("business_id", "name")
        .agg(repeated_terms.alias("terms"))
        # Inference is compute-heavy, so use all shuffle partitions even for small inputs.
        .repartition(shuffle_partitions(word_counts.sparkSession), "business_id")
        .groupBy("business_id")
        .agg(flatten(collect_list("terms")).alias("terms"))
    )


def _fit_lda(documents: DataFrame, topics: int, tolerance: float) -> LDAModel:
    """Fit LDA, doubling iterations until perplexity plateaus, as Spark has no convergence check."""
    lda = LDA(k=topics, seed=SEED, subsamplingRate=1.0, learningOffset=1.0)
    iterations = INITIAL_ITERATIONS
    prev_loss = math.inf
    while True:
        model = lda.setMaxIter(iterations).fit(documents)
        loss = model.logPerplexity(documents)
        if not prev_loss - loss > tolerance:
            return model
        iterations, prev_loss = 2 * iterations, loss


def compute_business_topics(
    reviews: DataFrame,
    tips: DataFrame,
    topics: int = 12,
    max_terms: int = MAX_TERMS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return each topic's share and top words for every business with at least one word.

    Businesses with no vocabulary words get the mean topic distribution of the others. Training
    stops when doubling the iterations lowers log perplexity by no more than ``tolerance``.
    """
    word_counts = materialize(_word_uses(reviews, tips), "uses")
    vocabulary = materialize(_vocabulary(word_counts, max_terms), "vocabulary")
    # Collects at most max_terms rows.
    terms = sorted(term for (term,) in vocabulary.select("name").distinct().collect())
    businesses = word_counts.select("business_id").distinct()
    distribution = lit([1 / topics] * topics)
    top_words = [""] * topics
    if terms:
        vectorizer = CountVectorizerModel.from_vocabulary(terms, "terms", "features")
        vectorized = vectorizer.transform(_build_documents(word_counts, vocabulary))
        documents = materialize(vectorized.drop("terms"), "texts")
        model = _fit_lda(documents, topics, tolerance)
        topic_rows = sorted(model.describeTopics(TOP_WORDS).collect())
        top_words = [
            " ".join(terms[index] for index in row.termIndices) for row in topic_rows
        ]
        inferred = vector_to_array("topicDistribution").alias("mix")
        distributions = materialize(
            model.transform(documents).select("business_id", inferred), "mixes"
        )
        mean = distributions.agg(
            array(*(avg(col("mix")[topic]) for topic in range(topics)))
        )
        businesses = businesses.join(distributions, "business_id", "left")
        distribution = coalesce("mix", lit(mean.first()[0]))
    shares = posexplode("mix").alias("topic", "share")
    business_topics = businesses.withColumn("mix", distribution).select(
        "business_id", shares
    )
    return business_topics.withColumn("top_words", lit(top_words)[col("topic")])
