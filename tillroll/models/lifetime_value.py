"""Two-stage customer lifetime value model: repeat purchase probability times conditional spend."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models import churn, spend
from tillroll.operators.value import with_expected_clv


def predict_value(
    churn_model: PipelineModel, spend_model: PipelineModel, customers: DataFrame
) -> DataFrame:
    """Add ``prob_active``, ``conditional_spend`` and their product. Both models run in one pass, with no join."""
    churn_scored_df = churn.score(churn_model, customers).select(
        *customers.columns, "prob_active"
    )
    spend_scored_df = spend.score(spend_model, churn_scored_df)
    return with_expected_clv(
        spend_scored_df.select(
            *churn_scored_df.columns,
            F.col("predicted_spend").alias("conditional_spend")
        )
    )
