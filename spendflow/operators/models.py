"""Learned reports: item categories from names, store segments and spend forecasts.

Training and scoring use Spark ML, so features are built and models fitted by
distributed jobs over the whole line and daily tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.schemas import LABELLED_CATEGORIES, OUTCOME_COLUMNS

FEATURE_BUCKETS = 1 << 18


def _item_text(df: DataFrame) -> DataFrame:
    """One text per line: lower-cased name and unit, so character n-grams cover Thai words without spaces."""
    text = F.concat_ws(" | ", F.lower(F.coalesce("name", F.lit(""))), F.lower(F.coalesce("unit", F.lit(""))))
    return df.withColumn("_text", text)


def item_grams() -> PipelineModel:
    """Counts of the character 1-3-grams of name and unit, hashed into a vector for each line."""
    chars = RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", minTokenLength=1, toLowercase=False)
    bigrams = NGram(n=2, inputCol="_chars", outputCol="_bi")
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_tri")
    grams = SQLTransformer(statement="SELECT *, concat(_chars, _bi, _tri) AS _grams FROM __THIS__")
    tf = HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=FEATURE_BUCKETS)
    return PipelineModel([chars, bigrams, trigrams, grams, tf])


def train_category_model(labelled: DataFrame) -> PipelineModel:
    """Fit TF-IDF weights and multinomial naive Bayes on lines whose label maps to a category.

    Building the grams is most of the work, so the lines are read once: both the weights and
    the model follow from each category's mean counts and from how many of its lines hold a gram.
    """
    train = _item_text(labelled.where(F.col("type").isin(LABELLED_CATEGORIES)))
    grams = item_grams()
    found = Summarizer.metrics("mean", "numNonZeros").summary(F.col("_tf"))
    per_type = grams.transform(train).groupBy("type").agg(found.alias("_found"), F.count("*").cast("double").alias("_lines"))
    per_type = per_type.select("type", "_lines", F.col("_found.mean").alias("_tf"), F.col("_found.numNonZeros").alias("_holding")).persist()
    try:
        idf = ElementwiseProduct(scalingVec=_gram_weights(per_type), inputCol="_tf", outputCol="_features")
        label = StringIndexer(inputCol="type", outputCol="_label", stringOrderType="alphabetAsc")
        bayes = NaiveBayes(
            featuresCol="_features", labelCol="_label", predictionCol="_prediction", weightCol="_lines", smoothing=0.5
        )
        fitted = Pipeline(stages=[idf, label, bayes]).fit(per_type)
    finally:
        per_type.unpersist()
    return PipelineModel([*grams.stages, *fitted.stages])


def _gram_weights(per_type: DataFrame) -> DenseVector:
    """Inverse document frequency of every gram; 0 for grams that fewer than two lines hold."""
    total = per_type.agg(F.sum("_lines").alias("lines"), Summarizer.sum(F.col("_holding")).alias("holding")).first()
    holding = np.rint(total.holding.toArray())
    return Vectors.dense(np.where(holding >= 2, np.log((total.lines + 1) / (holding + 1)), 0.0))


def predict_categories(model, lines: DataFrame) -> DataFrame:
    """Add ``category``, the model's category for each line."""
    labels = model.stages[-2].labels
    scored = model.transform(_item_text(lines))
    to_text = IndexToString(inputCol="_prediction", outputCol="category", labels=labels)
    return to_text.transform(scored)


def propose_categories(keyed_lines: DataFrame) -> DataFrame:
    """A proposed category for every named line whose label maps to ``none``."""
    model = train_category_model(keyed_lines)
    todo = keyed_lines.where((F.col("type") == "none") & F.col("name").isNotNull() & (F.col("name") != ""))
    return predict_categories(model, todo).select("bill_id", "line_no", "name", "category")


def holdout_accuracy(keyed_lines: DataFrame) -> float:
    """Accuracy on labelled lines of even bill ids for a model trained on odd ones."""
    labelled = keyed_lines.where(F.col("type").isin(LABELLED_CATEGORIES))
    model = train_category_model(labelled.where(F.col("bill_id") % 2 == 1))
    scored = predict_categories(model, labelled.where(F.col("bill_id") % 2 == 0))
    row = scored.agg(F.avg((F.col("category") == F.col("type")).cast("double")).alias("acc")).first()
    return float(row["acc"])


def store_spend_segments(daily: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stores by how their spend divides across categories (k-means on category shares)."""
    sums = daily.groupBy("store_id").agg(*[F.sum(c).alias(c) for c in OUTCOME_COLUMNS], F.sum("total").alias("_all"))
    share_cols = [f"{c}_share" for c in OUTCOME_COLUMNS]
    shares = sums.select(
        "store_id",
        F.col("_all").alias("spend"),
        *[F.coalesce(F.col(c) / F.when(F.col("_all") != 0, F.col("_all")), F.lit(0.0)).alias(f"{c}_share")
          for c in OUTCOME_COLUMNS],
    )
    features = VectorAssembler(inputCols=share_cols, outputCol="_features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment").fit(features)
    return model.transform(features).select("store_id", F.col("segment").cast("int"), "spend", *share_cols)


def store_spend_forecast(daily: DataFrame, half_life_weeks: float = 8.0, horizon_days: int = 7) -> DataFrame:
    """Seasonal-mean forecast of each store's spend for the week after the newest day of all stores.

    For each weekday the forecast is the store's weighted mean spend on that
    weekday from its first day to that newest day (days without a row count as
    zero, so the forecast of a store that went quiet falls). A week's weight halves every ``half_life_weeks``. A weekday
    that a history of under a week lacks gets the mean of the days there are.
    One row per store and forecast day.
    """
    fall = 0.5 ** (1 / half_life_weeks)
    newest = daily.agg(F.max("date").alias("_last"))
    per_store = daily.groupBy("store_id").agg(F.min("date").alias("_first"), F.sum("total").alias("_all"))
    per_store = per_store.crossJoin(F.broadcast(newest))  # one row
    age = F.floor(F.date_diff("_last", "date") / 7)
    by_weekday = daily.join(per_store, "store_id").groupBy("store_id", F.dayofweek("date").alias("_dow")).agg(
        F.sum(F.col("total") * F.pow(F.lit(fall), age)).alias("_sum")
    )
    days = per_store.select("store_id", "_last", "_first", "_all", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead"))
    days = days.withColumn("date", F.date_add(F.col("_last"), F.col("_ahead"))).withColumn(
        "_dow", F.dayofweek("date")
    )
    joined = days.join(by_weekday, ["store_id", "_dow"], "left")
    # How often the weekday occurs from the first day to the last, and the sum of the weights of these weeks.
    span = F.date_diff("_last", "_first") + 1
    times = F.floor((span + (F.col("_ahead") - 1) % 7) / 7)
    weights = (1 - F.pow(F.lit(fall), times)) / (1 - fall)
    forecast = F.when(times > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / weights).otherwise(F.col("_all") / span)
    w = Window.partitionBy("store_id").orderBy("date")
    return joined.select(
        "store_id",
        "date",
        forecast.alias("forecast"),
        F.sum(forecast).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_forecast"),
    )
