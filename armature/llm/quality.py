"""Quality rules: base checks on words, and a log-likelihood ratio against trusted text.

Every text is judged by how much likelier its word n-grams are under trusted
text than under the raw corpus. Unigrams and bigrams are hashed into a fixed
number of buckets; both corpora are multinomials over the buckets, and a text's
score is its mean log ratio per n-gram. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.rows import broadcast_if_few

BUCKETS = 1 << 14
LEAST_SCORE = -0.1
LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def buckets(tokens: Column) -> Column:
    """Hash buckets of all unigrams and bigrams, in order."""
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(BUCKETS)).cast("int")
    return let(
        tokens,
        lambda all_words: F.transform(
            all_words, lambda word, i: F.array(bucket(word), bucket(word, F.get(all_words, i + 1)))
        ),
    )


def _joined_by(width: int):
    """Hash each run of ``width`` words together with the run that follows it."""
    return lambda runs: F.transform(runs, lambda run, i: F.xxhash64(run, F.get(runs, i + width)))


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    ``window`` is a power of two; runs are compared by 64-bit hashes.
    """
    hashes, width = F.transform(tokens, lambda word: F.xxhash64(word)), 1
    while width < window:
        hashes = let(hashes, _joined_by(width))
        width *= 2

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def places(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
            repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
            return F.array_sort(F.transform(repeated, lambda x: x["at"]))

        def union(at: Column) -> Column:
            reach = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
            return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

        return let(let(placed, places), union)

    counted = let(
        F.slice(hashes, 1, F.size(tokens) - (window - 1)),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
    )
    return F.when(F.size(tokens) <= window, 0).otherwise(counted).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def log_ratios(documents: DataFrame, trusted: DataFrame) -> Column:
    """Log ratio of each bucket's share in trusted documents to its share in all documents.

    ``trusted`` holds the doc_id of every document of the target. Counts of the raw
    corpus cover every document. Each bucket starts at one in both.
    """
    target = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("is_target", F.lit(1))
    grams = (
        documents.select("doc_id", "text")
        .join(broadcast_if_few(target), "doc_id", "left")
        .select("is_target", F.explode(F.flatten(buckets(words(F.col("text"))))).alias("bucket"))
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("is_target").alias("good"))
    table = (
        documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left").na.fill(0, ["raw", "good"])
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "good"))).alias("n"), F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    )
    shift = F.log((F.col("good") + BUCKETS) / (F.col("raw") + BUCKETS))
    ratios = F.transform("n", lambda x: F.log((x["good"] + 1) / (x["raw"] + 1)) - shift)
    return table.select(ratios.alias("ratios")).scalar()


def quality_rules(documents: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row for each document with its word counts, score and verdict.

    ``base_failed`` marks fewer than 20 words, or over 30 percent of the words in
    8-word runs that the text repeats. ``score`` is the mean log ratio per n-gram
    (0 without words, and for all when no document is trusted); a document is
    kept if it passes the base checks and scores at least ``least_score``.
    Repeated rows get equal results; ``document`` holds the input row.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id", text.alias("text"), words(F.col("text")).alias("tokens"), log_ratios(documents, trusted).alias("ratios"),
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
    ).select(
        "doc_id",
        "document",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        let(
            F.col("ratios"),
            lambda ratios: F.aggregate(
                buckets(F.col("tokens")),
                F.lit(0.0),
                lambda total, x: total + F.get(ratios, x[0]) + F.get(ratios, x[1]),
            ),
        ).alias("total"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    score = F.col("total") / F.greatest(2 * F.col("n_words"), F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (score >= least_score)).alias("kept"), score.alias("score"), "document",
    )


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents whose label says good quality and not toxic."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 AND toxic = 0").select("doc_id")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, score and verdict of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return quality_rules(documents, trusted_documents(spark, root)).drop("document")
