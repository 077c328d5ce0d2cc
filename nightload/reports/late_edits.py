"""Model the risk that a document is edited after the look-back window, so no run picks it up."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.policies import LOOKBACK_DAYS
from nightload.functions.text import normalize_text_sql
from nightload.operators.merges import union_by_name
from nightload.sources.literals import create_literal_df
from nightload.sources.scratch import Scratch

FEATURE_COLUMNS = [
    "type_feature",
    "payment_feature",
    "amount_feature",
    "no_amount_feature",
]
NUM_HASHED_FEATURES = 4096
MIN_RISK = 1e-6


def label_late_edits(
    tickets: DataFrame, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add the ``edited_late`` label, dropping tickets without a creation time."""
    lag_days = "datediff(to_date(modified_at), to_date(created_at))"
    return tickets.filter("created_at IS NOT NULL").withColumn(
        "edited_late", F.expr(f"coalesce({lag_days} > {look_back_days:d}, false)")
    )


def _with_features(tickets: DataFrame) -> DataFrame:
    """Add feature columns from the fields available when a document is created."""
    return tickets.selectExpr(
        "*",
        "coalesce(doc_type, '') AS type_feature",
        f"coalesce(ltrim({normalize_text_sql('payment_method')}), '') AS payment_feature",
        "coalesce(round(log1p(abs(double(net_amount))), 1), 0D) AS amount_feature",
        "double(net_amount IS NULL) AS no_amount_feature",
    )


def _hash_features(rows: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no vocabulary, so it handles unseen values."""
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(rows)


def fit_risk(labelled_df: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression of ``edited_late`` on type, payment method and amount.

    Identical examples are aggregated into weighted rows, so the table is scanned once and the
    optimizer iterates over a few thousand rows. One example per class is added as a prior, which
    keeps the model defined when the training data is empty or has only one class.
    """
    weighted_df = (
        _with_features(labelled_df)
        .groupBy(*FEATURE_COLUMNS, F.expr("double(edited_late) AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    prior = [{"label": label, "weight": 1} for label in (0, 1)]
    training_df = union_by_name(
        [
            weighted_df,
            create_literal_df(
                labelled_df.sparkSession, prior, "label DOUBLE, weight DOUBLE"
            ),
        ]
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=50, tol=1e-4
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        regression.fit(_hash_features(scratch.save(training_df))).save(model_path)


def score_risk(tickets: DataFrame, model_path: str) -> DataFrame:
    """Score tickets with a saved model, adding a ``risk`` strictly between 0 and 1."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(_with_features(tickets))
    )
    probability = vector_to_array(F.col("probability"))[1]
    risk = F.least(F.greatest(probability, F.lit(MIN_RISK)), F.lit(1 - MIN_RISK))
    return scored.select(*tickets.columns, risk.alias("risk"))
