"""Text models over feedback comments, trained and evaluated with Spark ML.

Reviews are split into training and held-out sets by a hash of the review,
so the split is the same on every run and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
FEATURES = 1 << 14


def split(reviews: DataFrame, key_columns: list[str], seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Training and held-out reviews (one in ``HOLDOUT_BUCKETS`` held out).

    Equal keys land on the same side, so a re-exported copy of a review never
    leaks from training into the held-out set.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns]), F.lit(HOLDOUT_BUCKETS))
    tagged = reviews.withColumn("_bucket", bucket)
    return tagged.where(F.col("_bucket") != 0).drop("_bucket"), tagged.where(F.col("_bucket") == 0).drop("_bucket")


def _text_stages(column: str = "comment_text"):
    return [
        RegexTokenizer(inputCol=column, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=FEATURES),
        IDF(inputCol="_tf", outputCol="_text"),
    ]


def tag_classifier_report(reviews: DataFrame) -> DataFrame:
    """Train a tag predictor on comment text and report held-out precision of its top tag.

    ``reviews`` has ``comment_text`` and ``tags``. Training rows are (comment,
    tag) pairs; the model's most probable tag for a held-out comment counts as
    correct when the review carries it. The baseline always predicts the most
    frequent training tag.
    """
    usable = reviews.select(
        "comment_text", F.array_distinct(F.filter("tags", lambda t: t.isNotNull())).alias("tags")
    ).where(F.col("comment_text").isNotNull() & (F.size("tags") > 0))
    train, test = split(usable, ["comment_text"])
    pairs = train.select("comment_text", F.explode("tags").alias("tag"))
    indexer = StringIndexer(inputCol="tag", outputCol="label", handleInvalid="skip")
    model = Pipeline(
        stages=_text_stages() + [indexer, LogisticRegression(featuresCol="_text", labelCol="label", maxIter=50, regParam=0.01)]
    ).fit(pairs)
    text_stages = len(_text_stages())
    labels = model.stages[text_stages].labelsArray[0]
    # Score with the text stages and the classifier only: held-out rows have no single tag.
    scorer = PipelineModel(stages=model.stages[:text_stages] + [model.stages[-1]])
    predicted = scorer.transform(test)
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    hits = predicted.select(F.array_contains("tags", label_of).alias("_hit"), F.array_contains("tags", F.lit(labels[0])).alias("_base"))
    return hits.agg(
        F.lit(train.count()).alias("train_reviews"),
        F.count(F.lit(1)).alias("test_reviews"),
        F.lit(len(labels)).alias("tags"),
        F.avg(F.col("_hit").cast("double")).alias("precision_at_1"),
        F.avg(F.col("_base").cast("double")).alias("baseline_precision_at_1"),
    )


def rating_model_report(reviews: DataFrame) -> DataFrame:
    """Predict star ratings from comment text and variant; held-out accuracy and MAE.

    Ratings other than 1 to 5 are left out.
    The baseline predicts the most frequent training rating.
    """
    usable = reviews.select(
        "comment_text", F.coalesce("test_version", F.lit("(none)")).alias("variant"), "star_rating"
    ).where(F.col("comment_text").isNotNull() & F.col("star_rating").isin(1, 2, 3, 4, 5))
    usable = usable.withColumn("label", F.col("star_rating").cast("double"))
    train, test = split(usable, ["comment_text"])
    stages = _text_stages() + [
        StringIndexer(inputCol="variant", outputCol="_variant_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="_variant_index", outputCol="_variant"),
        VectorAssembler(inputCols=["_text", "_variant"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    mode = (
        train.groupBy("label").count()
        .withColumn("_r", F.row_number().over(Window.orderBy(F.desc("count"), "label")))
        .where(F.col("_r") == 1).select("label").first()[0]
    )
    predicted = model.transform(test)
    return predicted.agg(
        F.lit(train.count()).alias("train_reviews"),
        F.count(F.lit(1)).alias("test_reviews"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mean_absolute_error"),
        F.avg((F.col("label") == F.lit(mode)).cast("double")).alias("baseline_accuracy"),
        F.avg(F.abs(F.col("label") - F.lit(mode))).alias("baseline_mean_absolute_error"),
    )
