"""Monthly customer snapshots: churn labels, the feature matrix and its encoding."""
