"""Predict a table's migration duration and failure risk from previous runs.

Both are generalized linear models over features known before a migration starts: the strategy and
table statistics. Training takes a few passes, each aggregating the examples into a small matrix.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    when,
)

from lakeshift.history.records import get_final_records
from lakeshift.settings import Strategy
from lakeshift.vocabulary import Phase
from lakeshift.workspace import materialize

# Statistic -> log of a typical value, used to center and scale the feature.
_LOG_FEATURE_CENTERS = {"file_count": 4.0, "data_size": 20.0, "partition_count": 3.0}
_FILE_FORMATS = ["ORC", "PARQUET", "AVRO", "TEXT"]
_STRATEGIES = [strategy.value for strategy in Strategy]
_NUM_OOV_BUCKETS = 3

# No migration takes e**30 ms (about 340 years); the cap keeps extreme extrapolations finite.
_MAX_LOG_DURATION = 30.0

# Training converges when no coefficient changes by more than the tolerance. The iteration limit
# only stops a diverging fit, which is then reported in the quality metrics.
_TOLERANCE, _ITERATION_LIMIT = 1e-3, 200


@dataclass(frozen=True)
class Forecast:
    #: One row per test record.
    predictions: DataFrame
    #: A single row of evaluation metrics.
    quality: DataFrame


def _category_index(value: Column, categories: list[str]) -> Column:
    """Return a category's one-hot index, hashing unknown values into out-of-vocabulary buckets."""
    position = array_position(lit(categories), value).cast("int")
    oov_index = pmod(F.hash(value), lit(_NUM_OOV_BUCKETS)) + len(categories)
    return when(position > 0, position - 1).otherwise(oov_index)


def _one_hot_encode(index: Column, categories: list[str], weight: Column) -> Column:
    """Return an array with ``weight`` at ``index`` and zeros elsewhere."""
    zero = lit(0.0)
    last_index = len(categories) + _NUM_OOV_BUCKETS - 1
    return concat(
        array_repeat(zero, index), array(weight), array_repeat(zero, last_index - index)
    )


def build_features() -> Column:
    """Build the feature vector from log-scaled statistics, their squares, format and strategy.

    Only some strategies move data, so each also gets an interaction term with the data size.
    """
    log_features, numeric_features = {}, []
    for name, center in _LOG_FEATURE_CENTERS.items():
        value = col("tbl_stats")[name]
        log_features[name] = coalesce(
            log1p(when(value >= 0, value)) / center - 1, lit(0.0)
        )
        numeric_features += [
            log_features[name],
            log_features[name] ** 2,
            value.isNull().cast("double"),
        ]
    strategy_index = _category_index(col("strategy"), _STRATEGIES)
    format_index = _category_index(col("tbl_stats.file_format"), _FILE_FORMATS)
    categorical_features = [
        _one_hot_encode(strategy_index, _STRATEGIES, lit(1.0)),
        _one_hot_encode(strategy_index, _STRATEGIES, log_features["data_size"]),
        _one_hot_encode(format_index, _FILE_FORMATS, lit(1.0)),
    ]
    return array_to_vector(concat(array(*numeric_features), *categorical_features))


def _split_train_test(
    records: DataFrame, is_eligible: Column, label: Column, cutoff: datetime
):
    """Split eligible final records into training (before the cutoff) and test (at or after) sets."""
    final_records = get_final_records(
        records, "phase_state", "strategy", "tbl_stats", "stage_ms"
    ).filter(is_eligible)
    is_before_cutoff = col("recorded_at") < lit(cutoff)
    examples = materialize(
        final_records.select(
            "record_id",
            "recorded_at",
            "stage_ms",
            label.alias("label"),
            build_features().alias("features"),
        )
    )
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def _fit_and_predict(
    train_df: DataFrame, test_df: DataFrame, family: str, model_dir: str
) -> tuple[DataFrame, bool]:
    """Fit and save a model, then return the test rows with a ``prediction`` and a convergence flag.

    Predictions come from the reloaded model, so they match what downstream consumers get.
    """
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-3, tol=_TOLERANCE, maxIter=_ITERATION_LIMIT
    ).fit(train_df)
    model.save(model_dir)
    scored_df = GeneralizedLinearRegressionModel.load(model_dir).transform(test_df)
    return scored_df, model.summary.numIterations < _ITERATION_LIMIT


def forecast_durations(
    records: DataFrame, cutoff: datetime, model_dir: str
) -> Forecast:
    """Train on tables completed before ``cutoff`` and predict the duration in ms of the rest.

    The quality metric is the RMSE of ln(1 + ms), with the training mean as a baseline.
    """
    is_completed = (col("phase_state") == Phase.PROCESSED) & (col("stage_ms") >= 0)
    train_df, test_df = _split_train_test(
        records, is_completed, log1p("stage_ms"), cutoff
    )
    train_count, mean_label = train_df.agg(count("*"), avg("label")).first()
    if train_count:
        scored_df, converged = _fit_and_predict(
            train_df, test_df, "gaussian", model_dir
        )
    else:
        scored_df = test_df.withColumn("prediction", lit(0.0))
        converged = False
    log_ms = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_DURATION))

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("label"), 2)))

    return Forecast(
        scored_df.select(
            "record_id",
            col("stage_ms").alias("actual_ms"),
            expm1(log_ms).alias("predicted_ms"),
        ),
        scored_df.agg(
            lit(train_count).alias("training_records"),
            count("*").alias("predicted_records"),
            rmse(log_ms).alias("rmse"),
            rmse(lit(mean_label or 0.0)).alias("baseline_rmse"),
            lit(converged).alias("converged"),
        ),
    )


def forecast_failures(records: DataFrame, cutoff: datetime, model_dir: str) -> Forecast:
    """Train on tables that completed or failed before ``cutoff``; predict failure risk for the rest.

    The quality metric is the area under the ROC curve.
    """
    phase = col("phase_state")
    is_terminal = phase.isin(Phase.PROCESSED, Phase.ERROR)
    is_failed = phase == Phase.ERROR
    train_df, test_df = _split_train_test(
        records, is_terminal, is_failed.cast("double"), cutoff
    )
    train_count, failure_count = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < failure_count < train_count:
        scored_df, converged = _fit_and_predict(
            train_df, test_df, "binomial", model_dir
        )
    else:
        scored_df = test_df.withColumn("prediction", lit(0.5))
        converged = False
    auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        scored_df
    )
    has_both_classes = F.min("label") < F.max("label")
    return Forecast(
        scored_df.select(
            "record_id",
            (col("label") > 0).alias("failed"),
            col("prediction").alias("risk"),
        ),
        scored_df.agg(
            lit(train_count).alias("training_records"),
            count("*").alias("scored_records"),
            when(has_both_classes, auc).alias("area_under_roc"),
            lit(converged).alias("converged"),
        ),
    )
