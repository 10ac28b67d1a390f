"""Logistic regression on voter roll features, with out-of-fold predictions for every row."""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from hustings.functions.draws import hash_bucket
from hustings.functions.votes import ELECTION_DAY, age_on
from hustings.session import run_concurrently
from hustings.sources.scratch import materialize

NUM_FOLDS = 3

_FEATURE_COLUMNS = [
    "age",
    "age_squared",
    "tenure",
    "gender",
    "country",
    "state",
    "city",
]
_NUM_HASHED_FEATURES = 1 << 13
# Variance of the Gaussian prior on the coefficients (L2 regularisation). Limits overfitting on small locations.
_PRIOR_VARIANCE = 0.25


def build_voter_features(
    voters: DataFrame, as_of_date: date = ELECTION_DAY
) -> DataFrame:
    """Return ``voter_id`` and the model features. Numeric features are clipped, centred and scaled."""

    def clip_and_scale(value: Column, low: int, high: int) -> Column:
        clipped = when(value < low, low).when(value > high, high).otherwise(value)
        return (clipped - (low + high) / 2) / ((high - low) / 4)

    age = clip_and_scale(age_on(as_of_date), 10, 90)
    return voters.select(
        "voter_id",
        age.alias("age"),
        (age * age).alias("age_squared"),
        clip_and_scale(col("registered_age"), -20, 40).alias("tenure"),
        "gender",
        col("address_country").alias("country"),
        col("address_state").alias("state"),
        concat_ws("/", "address_state", "address_city").alias("city"),
    )


def predict_out_of_fold(
    examples: DataFrame, classes: int, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return ``voter_id``, ``label`` and an array of out-of-fold class probabilities (``chances``).

    ``examples`` is the output of ``build_voter_features`` plus a ``label`` column. Voters are hashed into folds, and
    each fold is scored by a model trained on the others. Identical examples are aggregated into weighted rows, so the
    cost of an iteration depends on the number of distinct feature combinations rather than the number of voters.
    """
    examples = materialize(
        examples.withColumn("fold", hash_bucket("voter_id", num_folds))
    )
    counts = examples.groupBy("fold", "label", *_FEATURE_COLUMNS).agg(
        count("*").alias("weight")
    )
    # A pseudocount of 0.5 per class, never held out, keeps all probabilities positive and every model well defined.
    pseudocounts = examples.sparkSession.range(classes, numPartitions=1).select(
        lit(-1).alias("fold"), col("id").alias("label"), lit(0.5).alias("weight")
    )
    cells = materialize(counts.unionByName(pseudocounts, allowMissingColumns=True))

    models = run_concurrently(
        examples.sparkSession,
        *(partial(_fit_logistic_regression, cells, fold) for fold in range(num_folds))
    )
    predictions = [
        model.transform(_hash_features(examples.filter(col("fold") == fold)))
        for fold, model in enumerate(models)
    ]
    return reduce(DataFrame.unionByName, predictions).select(
        "voter_id", "label", vector_to_array("probability").alias("chances")
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(df)


def _fit_logistic_regression(
    cells: DataFrame, held_out_fold: int
) -> LogisticRegressionModel:
    training_set = cells.filter(col("fold") != held_out_fold)
    (total_weight,) = training_set.agg(F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return estimator.fit(_hash_features(training_set))
