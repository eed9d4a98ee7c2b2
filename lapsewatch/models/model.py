"""A fitted churn model: scoring, saving and loading."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, PredictionModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import to_indicator
from lapsewatch.operators.cleaning import fill_missing
from lapsewatch.schema import DECISION_THRESHOLD, SCORE_COL, InputError, require_columns
from lapsewatch.sources import files

VECTOR_COLUMN = "features"


def _build_assembler(features: tuple[str, ...]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COLUMN)


def with_feature_vector(users_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add a dense MLlib vector of ``features``, filling missing values with 0. Raise an error listing missing columns.

    The assembler is used only to validate the columns and generate the vector metadata. It is slow to run and emits
    sparse vectors for rows with many zeros, which would force a search for the feature at every node of every tree.
    """
    require_columns(users_df.columns, features, "the feature table")
    filled_df = fill_missing(users_df, features)
    vector_field = _build_assembler(features).transform(filled_df).schema[VECTOR_COLUMN]
    dense_vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    return filled_df.select(
        "*", dense_vector.alias(VECTOR_COLUMN, metadata=vector_field.metadata)
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted MLlib model and its ordered input features."""

    features: tuple[str, ...]
    fitted: PredictionModel

    def score(
        self, users_df: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add the churn probability ``score`` and the 0/1 ``prediction``. Each row is scored independently."""
        predictions_df = self.fitted.transform(
            with_feature_vector(users_df, self.features)
        )
        if isinstance(self.fitted, ProbabilisticClassificationModel):
            probability = vector_to_array("probability")[1]
        else:
            # A regression leaf predicts its churn rate. Clamp to [0, 1] to guard against rounding error.
            probability = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        scored_df = predictions_df.select(
            *users_df.columns, probability.alias(SCORE_COL)
        )
        return scored_df.withColumn(
            "prediction", to_indicator(F.col(SCORE_COL) >= threshold)
        )

    def save(self, path: str) -> None:
        """Overwrite ``path`` with a standard MLlib pipeline whose first stage records the feature order."""
        PipelineModel(
            [_build_assembler(self.features), self.fitted]
        ).write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        assembler, model = PipelineModel.load(path).stages
        return cls(tuple(assembler.getInputCols()), model)


def load_feature_names(spark: SparkSession, path: str) -> list[str]:
    """Read the ordered feature names of a saved model without loading the model."""
    if not files.is_complete(spark, f"{path}/metadata"):
        raise InputError(f"missing input: {path} holds no completely saved model")
    return (
        spark.read.json(f"{files.escape_glob(path)}/stages/0_*/metadata")
        .first()
        .paramMap.inputCols
    )


def load_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of a saved tree or ensemble. ``split.featureIndex`` is -1 for leaf nodes."""
    model_data_df = spark.read.parquet(f"{files.escape_glob(path)}/stages/1_*/data")
    nodes_df = (
        model_data_df.select("nodeData.*")
        if "nodeData" in model_data_df.columns
        else model_data_df
    )
    require_columns(
        nodes_df.columns,
        ["split"],
        f"the model at {path}, which should be made of trees,",
    )
    return nodes_df
