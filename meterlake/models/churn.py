"""Churn prediction for the bank customers in the loaded CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p, lower, trim
from pyspark.sql.types import StructType

from meterlake.columns import CUSTOMER_SCHEMA
from meterlake.models.additive import AdditiveModel, logistic
from meterlake.models.features import clip_and_impute, flag, hinge_features
from meterlake.plans.csv_loads import parse_lines
from meterlake.sources.delimited import field_count


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression on customer attributes, excluding name and ID."""

    log_odds: AdditiveModel

    @staticmethod
    def examples(lines_df: DataFrame) -> DataFrame:
        """Parse complete CSV lines labelled 0 or 1 into typed rows. Unparseable values are null."""
        schema = StructType.fromDDL(CUSTOMER_SCHEMA)
        customers = parse_lines(lines_df, schema)
        is_complete = field_count("line_text") == len(schema)
        return customers.filter(is_complete & col("fields.exited").isin("0", "1")).drop(
            "line_text", "fields", "problem"
        )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ChurnModel":
        product_count = col("product_count")
        features = [
            *hinge_features(clip_and_impute("age", 16, 100, missing=38), [45]),
            clip_and_impute("credit_score", 300, 900, missing=650),
            clip_and_impute("tenure_years", 0, 50, missing=5),
            log1p(clip_and_impute("balance", 0, 1e9, missing=0)),
            log1p(clip_and_impute("salary", 0, 1e9, missing=100_000)),
            *map(
                flag,
                [
                    product_count == 1,
                    product_count == 2,
                    product_count >= 3,
                    col("is_active"),
                    ~col("is_active"),
                ],
            ),
        ]
        return cls(
            AdditiveModel.fit_odds(
                _with_region(train_df),
                col("exited"),
                features,
                [["region"]],
                prior_rows=50,
            )
        )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add the predicted churn `probability`."""
        df = _with_region(customers)
        return self.log_odds.predict(df, "probability", logistic).drop("region")


def _with_region(customers: DataFrame) -> DataFrame:
    return customers.withColumn("region", lower(trim("home_region")))
