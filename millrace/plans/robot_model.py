"""Classify wiki edits as bot or human so that unlabeled edits do not have to be dropped.

The model is a logistic regression on hashed edit features. The username is excluded because it
would leak the label for known bots and would not generalize to new ones.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    log2,
)

from millrace.functions.text import split_words
from millrace.reporting import Report, report_metrics
from millrace.workspace import new_scratch_path

HELD_OUT_DAY = "2022-05-15"

_CATEGORICAL_COLUMNS = (
    "channel",
    "page_namespace",
    "is_anonymous",
    "is_minor",
    "is_new",
    "is_unpatrolled",
)
_NUM_FEATURES = 1 << 15
_MAX_ITER = 20
_REG_PARAM = 0.002


def with_robot_score(edits: DataFrame, training: DataFrame) -> DataFrame:
    """Train on the labeled ``training`` rows and add each edit's predicted bot probability."""
    labeled_df = training.withColumn("label", _label()).filter(col("label").isNotNull())
    (positive_rate,) = labeled_df.agg(avg("label")).first()
    if positive_rate in (None, 0, 1):
        return edits.withColumn(
            "robot_score", lit(0.5 if positive_rate is None else positive_rate)
        )
    scored_df = _fit_model(labeled_df).transform(_with_features(edits))
    # Round because the trailing digits depend on the order in which task gradients are summed.
    score = F.round(vector_to_array(col("probability"))[1], 6)
    return scored_df.select(*edits.columns, score.alias("robot_score"))


def score_edits(
    edits: DataFrame, output_path: str, held_out_day: str = HELD_OUT_DAY
) -> Report:
    """Write bot scores for unlabeled edits and for a holdout day excluded from training.

    Reports ROC AUC on the holdout day if it contains both classes. Fails if the output path
    already exists.
    """
    is_held_out = coalesce(col("edit_time").startswith(held_out_day), lit(False))
    inference_df = edits.filter(is_held_out | col("is_robot").isNull())
    scored_df = with_robot_score(inference_df, training=edits.filter(~is_held_out))
    scored_df = scored_df.select(
        "edit_time", "channel", "user_name", "page", "is_robot", "robot_score"
    )
    scored_df.write.parquet(output_path, mode="errorifexists")
    output_df = edits.sparkSession.read.schema(scored_df.schema).parquet(output_path)
    return report_metrics(
        "robot_model.score_edits", area_under_roc=_area_under_roc(output_df)
    )


def _fit_model(labeled_df: DataFrame) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        maxIter=_MAX_ITER, regParam=_REG_PARAM, standardization=False
    )
    # Save and reload the model to drop its training summary. The summary references the
    # SparkSession, which cannot be serialized for tasks once it has observed metrics.
    model_path = new_scratch_path(labeled_df.sparkSession, "robot-model")
    estimator.fit(_with_features(labeled_df)).save(model_path)
    return LogisticRegressionModel.load(model_path)


def _area_under_roc(scored_df: DataFrame) -> float | None:
    labeled_df = scored_df.select(_label().alias("label"), "robot_score").dropna()
    if labeled_df.agg(avg("label")).first()[0] in (None, 0, 1):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="robot_score").evaluate(
        labeled_df
    )


def _label() -> Column:
    return col("is_robot").cast("double")


def _with_features(edits: DataFrame) -> DataFrame:
    features = {
        **{name: col(name) for name in _CATEGORICAL_COLUMNS},
        "has_country": col("country_name").isNotNull(),
        "added": _log2_bucket(col("added")),
        "deleted": _log2_bucket(col("deleted")),
        "comment_length": _log2_bucket(length("edit_comment")),
    }
    feature_tokens = array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
    comment_tokens = split_words(coalesce("edit_comment", lit("")))
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        edits.withColumn("traits", concat(feature_tokens, comment_tokens))
    )


def _log2_bucket(count: Column) -> Column:
    return floor(log2(count.cast("double") + 1))
