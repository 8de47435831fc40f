"""A cancellation model for current bookings: Spark ML logistic regression.

Features are booking facts known when the booking is made or amended: lead
time, stay length, party, rate, requests, changes, and the hotel, market,
channel, deposit, customer type, meal, room and country labels. The outcome
columns (``is_canceled``, ``reservation_status``, its date, ``updated_at``)
are never features. Agents and countries are hashed, so only the labels of
columns with few values are gathered for the model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import count_text

NUMERIC = [
    "lead_time", "arrival_date_week_number", "stays_in_weekend_nights", "stays_in_week_nights",
    "is_repeated_guest", "booking_changes", "days_in_waiting_list", "adr",
    "required_car_parking_spaces", "total_of_special_requests",
]
CATEGORICAL = [
    "hotel", "market_segment", "distribution_channel", "deposit_type", "customer_type", "meal",
    "reserved_room_type", "assigned_room_type",
]
HASHED, HASH_BUCKETS = ["country", "agent"], 1 << 14
HOLDOUT_MODULUS = 5
#: Bookings in a task of the regression, which keeps their features, far larger than on disk.
TASK_BOOKINGS = 200_000


def features(df: DataFrame) -> DataFrame:
    """Model inputs: numeric facts, parsed head counts, normalised labels."""
    cols = {c: F.col(c).cast("double") for c in NUMERIC}
    for c in ("adults", "children", "babies"):
        cols[f"{c}_n"] = F.coalesce(count_text(c).cast("double"), F.lit(0.0))
    cols["room_changed"] = (F.col("reserved_room_type") != F.col("assigned_room_type")).cast("double")
    for c in CATEGORICAL + HASHED:
        cols[f"{c}_label"] = F.coalesce(F.upper(F.trim(F.col(c).cast("string"))), F.lit("NONE"))
    return df.select("booking_id", F.col("is_canceled").cast("double").alias("label"), *[v.alias(k) for k, v in cols.items()])


def pipeline() -> Pipeline:
    """Encode labels, scale numbers, fit an elastic-net logistic regression (sparse weights keep
    the many one-hot labels from overfitting)."""
    labels = [f"{c}_label" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=labels, outputCols=[f"{c}_ix" for c in labels], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in labels], outputCols=[f"{c}_oh" for c in labels], handleInvalid="keep")
    hasher = FeatureHasher(inputCols=[f"{c}_label" for c in HASHED], outputCol="hashed", numFeatures=HASH_BUCKETS)
    numbers = NUMERIC + ["adults_n", "children_n", "babies_n", "room_changed"]
    dense = VectorAssembler(inputCols=numbers, outputCol="numeric_vec", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric_vec", outputCol="numeric_scaled", withMean=True, withStd=True)
    assembled = VectorAssembler(inputCols=["numeric_scaled", "hashed"] + [f"{c}_oh" for c in labels], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, elasticNetParam=0.5
    )
    return Pipeline(stages=[indexer, encoder, hasher, dense, scaler, assembled, lr])


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training bookings, held-out bookings with ``booking_id % 5 = 0``)."""
    held = F.pmod(F.col("booking_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return df.filter(~held), df.filter(held)


def dealt_out(train: DataFrame) -> DataFrame:
    """The training bookings in parts of about ``TASK_BOOKINGS``, however many of them a file holds."""
    return train.repartition(train.count() // TASK_BOOKINGS + 1, "booking_id")


def fit(train: DataFrame) -> PipelineModel:
    """Fit the encoders on the bookings as stored, and the regression on bookings dealt out to its tasks.

    The regression reads them several times, so they are kept on disk meanwhile.
    """
    *encoders, regression = pipeline().getStages()
    encoded = Pipeline(stages=encoders).fit(train)
    dealt = dealt_out(train).persist(StorageLevel.DISK_ONLY)
    try:
        return PipelineModel([*encoded.stages, regression.fit(encoded.transform(dealt))])
    finally:
        dealt.unpersist()


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """``booking_id`` and ``cancel_probability`` in [0, 1] for each row of a feature table."""
    scored = model.transform(feats)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("cancel_probability"))


def train_and_score(current: DataFrame, root: str) -> DataFrame:
    """Fit on the training bookings, store the model, store and return the held-out scores.

    The feature table is written once to ``root`` and read back, so the
    fitting passes (label indexing, scaling, the regression's iterations)
    read it instead of recomputing the reduction of the feed each time.
    """
    spark = current.sparkSession
    features(current).write.mode("overwrite").parquet(f"{root}/features")
    train, held = split(spark.read.parquet(f"{root}/features"))
    model = fit(train)
    model.write().overwrite().save(f"{root}/model")
    stored = PipelineModel.load(f"{root}/model")
    score(stored, held).write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
