"""Validation, evaluation, calibration and serving of upstream churn scores."""
