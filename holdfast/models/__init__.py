"""Training, packaging and explaining churn models."""
