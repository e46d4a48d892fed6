"""Vocabulary statistics for the books: word ranks, vocabulary sizes and TF-IDF scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.functions.words import leading_word, split_tokens, token_words
from tarnhouse.jobs.text.frequency import count_words, explode_words, load_books
from tarnhouse.operators import sketches
from tarnhouse.operators.joins import as_lookup
from tarnhouse.operators.ranking import top_k_per_group
from tarnhouse.operators.windows import Running, split_into_even_blocks
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.workspace import materialize, new_folder_path


def rank_vocabulary(books: DataFrame) -> DataFrame:
    """Return each word's ``count``, document frequency (``books``) and rank (``position``).

    Words are ranked by count. ``coverage`` is the cumulative fraction of all word occurrences.
    """
    vocabulary = (
        count_words(books, ["book_id"])
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count("*").alias("books"))
    )
    blocked_df, window = split_into_even_blocks(
        vocabulary, [], [F.desc("count"), "word"]
    )
    running_aggs = {"position": Running.sum(F.lit(1)), "covered": Running.sum("count")}
    return window.accumulate(
        blocked_df, running_aggs, totals={"total": "covered"}
    ).selectExpr("word", "count", "books", "position", "covered / total AS coverage")


def summarize_vocabularies(books: DataFrame) -> DataFrame:
    """Count lines, tokens, and total, distinct, single-occurrence and exclusive words per book.

    The difference between ``tokens`` and ``words`` is the number of tokens the word pattern drops.
    """
    counts = (
        books.select(
            "book_id", F.posexplode_outer(token_words("value")).alias("place", "word")
        )
        .groupBy("book_id", "word")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("lines"),
            F.count("word").alias("tokens"),
            F.count_if(F.col("word") != "").alias("words"),
        )
    )
    metrics = {
        "lines": F.sum("lines"),
        "tokens": F.sum("tokens"),
        "words": F.sum("words"),
        "distinct_words": F.count_if(F.col("words") > 0),
        "once_words": F.count_if(F.col("words") == 1),
    }
    # Aggregate by book and by word in one pass. On word rows, distinct_words is the book count.
    aggregated = (
        counts.withColumn("owner", F.col("book_id"))
        .groupingSets([["book_id"], ["word"]], "book_id", "word")
        .agg(
            F.min("owner").alias("owner"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    is_book_row = F.col("book_id").isNotNull()
    return aggregated.groupBy(F.col("owner").alias("book_id")).agg(
        *(
            sum_or_zero(F.when(is_book_row, F.col(name))).alias(name)
            for name in metrics
        ),
        F.count_if(~is_book_row & (F.col("distinct_words") == 1)).alias("own_words"),
    )


def find_word_rule_losses(lines: DataFrame) -> DataFrame:
    """Find tokens that the word pattern truncates or drops, with the extracted ``word``, if any.

    Many rows with ``loses_letters`` set indicate that the corpus needs a different word pattern.
    """
    token = F.col("token")
    return (
        lines.select(F.explode(split_tokens(F.lower("value"))).alias("token"))
        .filter(token.rlike("[^a-z]"))
        .groupBy(token)
        .count()
        .select(
            token,
            F.nullif(leading_word(token), F.lit("")).alias("word"),
            "count",
            token.rlike(r"^[a-z]*+\P{L}*+\p{L}").alias("loses_letters"),
        )
    )


def most_distinctive_words(books: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words in each book by TF-IDF ``score``."""
    term_freq = materialize(count_words(books, ["book_id"]))
    num_books = term_freq.agg(F.count_distinct("book_id")).scalar()
    doc_freq = term_freq.groupBy("word").agg(F.count("*").alias("books"))
    # Left join: term_freq compresses so well that an inner join might broadcast it and rank in one task.
    scored = term_freq.join(as_lookup(doc_freq), "word", "left").withColumn(
        "score", F.col("count") * F.ln(num_books / F.col("books"))
    )
    # Compare scores at six decimal places so that floating-point error does not break ties.
    ranked = top_k_per_group(
        scored, ["book_id"], [F.rint(F.col("score") * 1e6).desc(), "word"], k
    )
    return ranked.select("book_id", "position", "word", "count", "books", "score")


def estimate_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate the words with relative frequency of at least ``min_support``, in bounded memory."""
    frequent_words = sketches.frequent_items(explode_words(lines), "word", min_support)
    return frequent_words.toDF("word", "approx_count", "total_words")


def estimate_vocabulary_sizes(books: DataFrame) -> DataFrame:
    """Estimate the distinct word count per book. A null ``book_id`` marks the corpus total."""
    per_book = (
        explode_words(books, ["book_id"])
        .groupBy("book_id")
        .agg(F.count("*").alias("words"), sketches.hll_sketch("word").alias("sketch"))
    )
    return per_book.rollup("book_id").agg(
        F.sum("words").alias("words"),
        sketches.estimate_merged_distinct_count("sketch").alias("approx_distinct"),
    )


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ranked vocabulary of the books as Parquet and return it."""
    vocabulary = rank_vocabulary(load_books(spark, data_dir))
    return overwrite_folder(vocabulary, new_folder_path(spark, "vocabulary"))


def book_vocabulary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary size and lexical richness for each book."""
    return summarize_vocabularies(load_books(spark, data_dir))


def word_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token in the books that the word pattern truncates or drops."""
    return find_word_rule_losses(load_books(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words in each book by TF-IDF."""
    return most_distinctive_words(load_books(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of the corpus."""
    return estimate_frequent_words(load_books(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count for each book and for the whole corpus."""
    return estimate_vocabulary_sizes(load_books(spark, data_dir))
