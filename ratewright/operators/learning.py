"""Linear models that are trained, saved and scored with Spark ML."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ratewright.functions.sql import clamp
from ratewright.operators.frames import cached, derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.sources.storage import write_table

# Least squares is solved exactly in one pass. Logistic regression runs until the relative loss
# improvement falls below this tolerance, with no iteration limit.
TOLERANCE = 1e-6
UNLIMITED_ITERATIONS = 2**31 - 1

EFFECTS_SCHEMA = "level string, effect double"


@dataclass(frozen=True)
class LinearModel:
    """Predicts the SQL expression ``label`` from three kinds of named feature expressions.

    * ``numbers`` are numeric features with one coefficient each. Nulls are imputed as 0.
    * ``categories`` are low-cardinality features, hashed into ``slots`` buckets.
    * ``entities``, such as sellers, have a cardinality that grows with the data. Each entity's
      effect is the mean residual of the rest of the model over its rows. The effects are saved as
      a table alongside the model and joined back for scoring.

    The feature vector size is therefore independent of data volume. ``shrinkage`` regularizes every
    coefficient and effect towards 0, more strongly when it has fewer training rows. Unseen values
    contribute nothing.
    """

    label: str
    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    shrinkage: float
    entities: Mapping[str, str] = field(default_factory=dict)
    is_probability: bool = False
    slots: int = 2048

    def train(self, df: DataFrame, path: str) -> None:
        """Fit the model to ``df`` and save it at ``path``."""
        columns = {"label": f"DOUBLE({self.label})", **self._features()}
        # A single Newton step, which is exact for squared loss.
        hessian = "prediction * (1 - prediction)" if self.is_probability else "1D"
        newton_step = f"sum(label - prediction) / (sum({hessian}) + {self.shrinkage})"
        with cached(derive(df, **columns).select(*columns)) as train_df:
            model = self._learner(train_df).fit(train_df)
            model.write().overwrite().save(f"{path}/coefficients")
            fitted = _with_margin(model, train_df)
            for name in self.entities:
                predictions = derive(
                    fitted, level=f"x_{name}", prediction=self._prediction()
                )
                effects = summarize(
                    predictions.where("level IS NOT NULL"),
                    ["level"],
                    effect=newton_step,
                )
                fitted = _add_entity_effect(
                    fitted, name, write_table(effects, f"{path}/{name}_effects")
                )

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``."""
        model = PipelineModel.load(f"{path}/coefficients")
        scored = _with_margin(model, derive(df, **self._features()))
        for name in self.entities:
            effects = df.sparkSession.read.schema(EFFECTS_SCHEMA).parquet(
                f"{path}/{name}_effects"
            )
            scored = _add_entity_effect(scored, name, effects)
        return derive(scored, prediction=self._prediction())

    def _prediction(self) -> str:
        return "1 / (1 + exp(-margin))" if self.is_probability else "margin"

    def _features(self) -> dict[str, str]:
        numeric = {
            f"x_{name}": f"coalesce(DOUBLE({sql}), 0)"
            for name, sql in self.numbers.items()
        }
        categorical = {**self.categories, **self.entities}
        return numeric | {
            f"x_{name}": f"STRING({sql})" for name, sql in categorical.items()
        }

    def _learner(self, train_df: DataFrame) -> Pipeline:
        row_count, mean, stddev = train_df.selectExpr(
            "count(*)", "avg(label)", "std(label)"
        ).first()
        if not stddev:
            probability = clamp(f"{mean or 0}D", 1e-6, 1 - 1e-6)
            margin = (
                f"ln({probability} / (1 - {probability}))"
                if self.is_probability
                else f"{mean or 0}D"
            )
            constant = SQLTransformer(
                statement=f"SELECT *, {margin} AS prediction FROM __THIS__"
            )
            return Pipeline(stages=[constant])
        categorical_cols = [f"x_{name}" for name in self.categories]
        hasher = FeatureHasher(
            inputCols=categorical_cols, outputCol="slots", numFeatures=self.slots
        )
        numeric_cols = [f"x_{name}" for name in self.numbers]
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "slots"], outputCol="features"
        )
        if self.is_probability:
            estimator = LogisticRegression(regParam=self.shrinkage / row_count)
        else:
            # Spark divides this penalty by the label's standard deviation.
            estimator = LinearRegression(
                regParam=self.shrinkage * stddev / row_count, solver="normal"
            )
        estimator.setParams(
            standardization=False, tol=TOLERANCE, maxIter=UNLIMITED_ITERATIONS
        )
        return Pipeline(stages=[hasher, assembler, estimator])


def _with_margin(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the linear predictor as ``margin``: the prediction, or the log-odds for a classifier."""
    scored = model.transform(df)
    has_log_odds = "rawPrediction" in scored.columns
    margin = (
        vector_to_array("rawPrediction")[1] if has_log_odds else scored["prediction"]
    )
    return scored.select(*df.columns, margin.alias("margin"))


def _add_entity_effect(df: DataFrame, entity: str, effects: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, effects.withColumnRenamed("level", f"x_{entity}"), [f"x_{entity}"]
    )
    return derive(joined, margin="margin + coalesce(effect, 0)").drop("effect")
