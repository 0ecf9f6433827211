"""Binary classification on the columns of a captured table."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import quoted, union_all
from wakeline.workspace import materialize

# Feature hashing keeps the model size independent of the cardinality of categorical columns.
NUM_HASH_FEATURES = 2**14

# A low-weight synthetic row per class and light regularization keep the coefficients finite
# when the training data has only one class or is perfectly separable.
PRIOR_WEIGHT = 0.01
REG_PARAM = 1e-6

_EPSILON = 1e-9


def parse_yes_no(text: Column) -> Column:
    """Parse "yes" or "no" as a boolean, ignoring case and surrounding spaces. Other values become null."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin("yes", "no"), normalized == "yes")


def _build_feature_stages(
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_buckets: int,
) -> list[Transformer]:
    """Build the stages that assemble ``features`` from mean-centered numeric and hashed categorical columns."""
    values = [f"double({quoted(name)})" for name in numeric_cols]
    means = training_df.selectExpr(
        *(
            f"sum({value} * weight) / sum(nvl2({value}, weight, NULL))"
            for value in values
        )
    )
    centered_exprs = {
        f"number_{i}": f"coalesce({value} - double('{mean or 0}'), 0)"
        for i, (value, mean) in enumerate(zip(values, means.first(), strict=True))
    }
    category_exprs = {
        f"level_{i}": f"coalesce('=' || lower(trim({quoted(name)})), 'null')"
        for i, name in enumerate(categorical_cols)
    }
    select_list = ", ".join(
        f"{expression} AS {name}"
        for name, expression in (centered_exprs | category_exprs).items()
    )
    hash_stages = (
        [
            FeatureHasher(
                inputCols=list(category_exprs),
                outputCol="levels",
                numFeatures=num_buckets,
            )
        ]
        if category_exprs
        else []
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        *hash_stages,
        VectorAssembler(
            inputCols=[
                *centered_exprs,
                *(stage.getOutputCol() for stage in hash_stages),
            ],
            outputCol="features",
        ),
    ]


def fit_binary_classifier(
    df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    num_buckets: int = NUM_HASH_FEATURES,
) -> PipelineModel:
    """Fit a logistic regression pipeline on rows with a non-null ``label``. It can be saved and can score raw rows.

    Numeric nulls are imputed with the training mean. Categorical values are trimmed and lowercased, with
    null as its own category, then hashed into ``num_buckets``, which should far exceed their cardinality.
    Identical rows are aggregated first, so training iterates over distinct rows weighted by count.
    """
    grouped = df.where(label.isNotNull()).groupBy(
        *numeric_cols, *categorical_cols, label.cast("double").alias("label")
    )
    training_df = materialize(grouped.agg(F.count("*").cast("double").alias("weight")))
    prior_df = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", f"{PRIOR_WEIGHT}D AS weight"
    )
    regression = LogisticRegression(weightCol="weight", regParam=REG_PARAM)
    stages = [
        *_build_feature_stages(
            training_df, numeric_cols, categorical_cols, num_buckets
        ),
        regression,
    ]
    return Pipeline(stages=stages).fit(union_all([training_df, prior_df]))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability``, clipped to lie strictly between 0 and 1."""
    probability = F.greatest(
        F.least(vector_to_array(F.col("probability"))[1], F.lit(1 - _EPSILON)),
        F.lit(_EPSILON),
    )
    return model.transform(df).select(
        *map(quoted, df.columns), probability.alias("probability")
    )
