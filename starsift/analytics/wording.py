"""Word frequencies in review texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, broadcast, col, count, explode

from starsift.functions.text import words
from starsift.schemas import NULL_PLACEHOLDER

WHOLE_STARS = (1, 2, 3, 4, 5)


def count_words_by_stars(reviews: DataFrame) -> DataFrame:
    """Compute the count and share of reviews containing each word, per integer star rating."""
    texts = reviews.filter(
        col("stars").isin(*WHOLE_STARS) & (col("text") != NULL_PLACEHOLDER)
    )
    texts = texts.distinct().select(col("stars").cast("int"), "text")
    # Safe to broadcast: at most five rows, one per rating.
    totals = broadcast(texts.groupBy("stars").count())
    return (
        texts.select("stars", explode(array_distinct(words("text"))).alias("word"))
        .groupBy("stars", "word")
        .agg(count("*").alias("review_count"))
        .join(totals, "stars")
        .withColumn("share", col("review_count") / col("count"))
        .drop("count")
    )
