"""A text model that predicts from an address whether the geocoder will match it.

The outcomes of earlier runs give labels. How an address is written decides most of them, so the
features are the words of the street line, with all numbers alike, and a few marks of its form.
The latest run is held out, as a model is used on addresses of the next one. Predictions let a
run submit likely matches first or skip near-certain failures.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def labeled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes with their features; ``label`` is 1.0 for ``Match`` and NULL for a lost reply."""
    street = F.upper(F.trim(F.coalesce("street", F.lit(""))))
    latest = outcomes.agg(F.max("run_date")).first()[0]
    return outcomes.select(
        "outcome_id",
        "run_date",
        "street",
        (F.col("match") == "Match").cast("double").alias("label"),
        F.when(F.col("run_date") == F.lit(latest), "holdout").otherwise("train").alias("split"),
        F.regexp_replace(street, "[0-9]+", "0").alias("text"),
        _flag(street.rlike(r"^[0-9]+[A-Z]? ")).alias("has_number"),
        _flag(street.rlike(r"\bP\.? *O\.? *BOX\b")).alias("is_po_box"),
        _flag(F.col("zip").rlike("^[0-9]{5}$")).alias("zip_ok"),
        _flag(F.col("street").isNull()).alias("no_street"),
        _flag(F.col("city").isNull()).alias("no_city"),
    )


def address_match_prediction(outcomes: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """Per earlier request: match probability, predicted label, actual label and split."""
    data = labeled_outcomes(outcomes)
    marks = ["has_number", "is_po_box", "zip_ok", "no_street", "no_city"]
    model = MLPipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^A-Za-z0-9]+", minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            VectorAssembler(inputCols=["tf", *marks], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(data.where("split = 'train' and label is not null"))
    scored = model.transform(data)
    return scored.select(
        "outcome_id",
        "run_date",
        "street",
        F.get(vector_to_array("probability"), 1).alias("p_match"),
        F.col("prediction").cast("int").alias("predicted_match"),
        F.col("label").cast("int").alias("actual_match"),
        "split",
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy of the model and of always predicting the majority class, on held-out rows."""
    held = predictions.where("split = 'holdout' and actual_match is not null")
    return held.agg(
        F.count("*").alias("n"),
        F.avg((F.col("predicted_match") == F.col("actual_match")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("actual_match"), 1 - F.avg("actual_match")).alias("majority_accuracy"),
    )
