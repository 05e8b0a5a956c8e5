"""Linear models with additive effects per zone, route or other group.

The group keys are high-cardinality and open-ended, so they cannot be one-hot encoded. Each effect
is instead the group's mean residual from the linear model, shrunk toward zero for small groups.
Effects are fitted by aggregation and applied by joins. Unseen groups have an effect of zero.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from meterlake.models.features import to_vector
from meterlake.operators.joins import join_groups
from meterlake.operators.task_sizes import repartition_by_row_count
from meterlake.scratch import materialize
from meterlake.session import in_own_session

Grouping = Sequence[str]


@dataclass(frozen=True)
class GroupEffects:
    """One lookup table per grouping, each with its key columns and an `effect` column."""

    tables: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        groupings: Sequence[Grouping],
        residual: Column,
        prior_weight: float,
        weight: Column | None = None,
    ) -> "GroupEffects":
        """Fit each grouping in turn to the remaining residual, scanning the input once.

        A group's effect is sum(residual) / (sum(weight) + `prior_weight`).
        """
        keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
        sum_exprs = (
            F.sum(residual).alias("_residual"),
            F.sum(lit(1.0) if weight is None else weight).alias("_weight"),
        )
        totals_df = df.groupBy(*keys).agg(*sum_exprs).withColumn("_explained", lit(0.0))
        if len(groupings) > 1:
            totals_df = materialize(totals_df)
        remaining_residual = F.sum(
            col("_residual") - col("_explained") * col("_weight")
        )
        effect = (remaining_residual / (F.sum("_weight") + prior_weight)).alias(
            "effect"
        )
        tables = []
        for grouping in groupings:
            fitted_df = cls(tables).add_to(totals_df, "_explained")
            tables.append(materialize(fitted_df.groupBy(*grouping).agg(effect)))
        return cls(tables)

    def add_to(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add each row's group effects to the value in `col_name`."""
        adjusted_value = col(col_name) + coalesce("effect", lit(0.0))
        for effects_df in self.tables:
            joined_df = join_groups(
                df, effects_df, effects_df.drop("effect").columns, "left"
            )
            df = joined_df.withColumn(col_name, adjusted_value).drop("effect")
        return df


@dataclass(frozen=True)
class AdditiveModel:
    """A model that scores each row as a linear predictor plus its group effects."""

    linear: Column
    effects: GroupEffects

    @classmethod
    def fit_mean(
        cls,
        df: DataFrame,
        label: Column,
        features: Sequence[Column],
        groupings: Sequence[Grouping],
        prior_rows: float,
    ) -> "AdditiveModel":
        """Fit a least-squares regression whose score estimates the label."""
        estimator = GeneralizedLinearRegression(regParam=1e-4, weightCol="weight")
        linear = _fit_linear(estimator, df, label, features)
        return cls(linear, GroupEffects.fit(df, groupings, label - linear, prior_rows))

    @classmethod
    def fit_odds(
        cls,
        df: DataFrame,
        label: Column,
        features: Sequence[Column],
        groupings: Sequence[Grouping],
        prior_rows: float,
    ) -> "AdditiveModel":
        """Fit a logistic regression whose score is the log odds that the label is true."""
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight")
        # The estimator caches each partition's features as one block and reads it every iteration.
        # It also plans its input several times, and with AQE each plan would rerun the shuffle.
        repartitioned_df = repartition_by_row_count(df, df.count())
        with in_own_session(
            repartitioned_df, "spark.sql.adaptive.enabled", "false"
        ) as train_df:
            linear = _fit_linear(estimator, train_df, label, features)
        # Fit the effects with one Newton step, where a row's weight p * (1 - p) is at most 1/4.
        probability = col("_chance")
        effects = GroupEffects.fit(
            df.withColumn("_chance", logistic(linear)),
            groupings,
            residual=label.cast("double") - probability,
            prior_weight=prior_rows / 4,
            weight=probability * (1 - probability),
        )
        return cls(linear, effects)

    def predict(
        self, df: DataFrame, output_col: str, inverse_link: Callable[[Column], Column]
    ) -> DataFrame:
        """Score each row, apply `inverse_link` and add the prediction as `output_col`."""
        scored_df = self.effects.add_to(
            df.withColumn(output_col, self.linear), output_col
        )
        return scored_df.withColumn(output_col, inverse_link(col(output_col)))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_linear(
    estimator: Estimator, df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit the estimator and return its linear predictor as an expression Spark can compile."""
    train_df = df.select(
        label.cast("double").alias("label"),
        to_vector(features).alias("features"),
        lit(1.0).alias("weight"),
    )
    # Two rows with near-zero weight, labelled 0 and 1, allow fitting empty or single-class data.
    dummy_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), to_vector([col("id")] * len(features)), lit(1e-6)
    )
    model = estimator.fit(train_df.union(dummy_df))
    terms = [
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
