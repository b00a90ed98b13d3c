"""Churn and spend models, trained with MLlib. Each is a ``PipelineModel`` of preprocessing and a fitted estimator."""
