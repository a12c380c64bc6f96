"""Predicting an incident's category from its free-text description.

Training pairs come from archived incidents whose code matches the catalog:
the label is the matched category, trimmed and upper-cased, and codes whose
catalog lines disagree on it are left out. Descriptions are lower-cased and
split into letter words (section numbers carry no category signal), hashed
into a sparse term vector and fed to a multinomial naive Bayes model. Both
training and scoring are distributed Spark ML stages; training is one
aggregation pass over the labelled rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_bounded


def clean_label(category: str = "category"):
    return F.upper(F.trim(F.col(category)))


def code_labels(codes: DataFrame) -> DataFrame:
    """``(code, label)`` for catalog codes whose lines agree on one label."""
    per_code = codes.groupBy("code").agg(
        F.min(clean_label()).alias("label"), F.max(clean_label()).alias("_other"))
    return per_code.where(F.col("label") == F.col("_other")).select("code", "label")


def labelled_descriptions(incidents: DataFrame, codes: DataFrame,
                          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(crimedescr, label)`` for incidents with a description and a labelled code."""
    labels = broadcast_bounded(code_labels(codes), max_broadcast_rows,
                               bound_by=codes.select("code"))
    described = incidents.where(F.col("crimedescr").isNotNull())
    joined = described.join(labels, described["ucr_ncic_code"] == labels["code"], "inner")
    return joined.select("crimedescr", "label")


def fit_description_model(labelled: DataFrame, num_features: int = 1 << 16,
                          smoothing: float = 0.5) -> PipelineModel:
    """Fit tokenizer, term hashing, label index and naive Bayes on ``labelled``."""
    tokenizer = RegexTokenizer(inputCol="crimedescr", outputCol="_words",
                               pattern="[^a-z]+", toLowercase=True, minTokenLength=2)
    tf = HashingTF(inputCol="_words", outputCol="_features", numFeatures=num_features)
    indexer = StringIndexer(inputCol="label", outputCol="_label", handleInvalid="skip")
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label",
                       predictionCol="_prediction", smoothing=smoothing,
                       modelType="multinomial")
    training = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[tokenizer, tf, indexer, bayes]).fit(training)
    finally:
        training.unpersist()
    return model


def predict_categories(model: PipelineModel, incidents: DataFrame,
                       keep: tuple[str, ...] = ("file_name", "line_no", "landed_at")) -> DataFrame:
    """``(*keep, crimedescr, category)`` with the predicted upper-case label."""
    indexer = model.stages[2]
    to_label = IndexToString(inputCol="_prediction", outputCol="category",
                             labels=indexer.labels)
    scoring = PipelineModel(stages=[model.stages[0], model.stages[1], model.stages[3]])
    text = incidents.withColumn("crimedescr", F.coalesce(F.col("crimedescr"), F.lit("")))
    scored = to_label.transform(scoring.transform(text))
    return scored.select(*keep, "crimedescr", "category")
