"""Column names shared by most jobs."""

# Identifies a person. `customer_id` is only a checkout-level ID, and one person can have many.
CUSTOMER = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
SNAPSHOT = "snapshot_date"
LABEL = "churn_label"
TARGET = "observed_target"
SCORE = "churn_probability"
TIER = "risk_tier"
RUN_TAG = "run_date_tag"

CUSTOMER_SNAPSHOT = [CUSTOMER, SNAPSHOT]
