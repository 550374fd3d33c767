"""Training, scoring and explainability for the churn, spend and revenue models."""
