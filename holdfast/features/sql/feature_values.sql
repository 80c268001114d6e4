-- The numeric features of the matrix in long form.
-- uses: churn_feature_matrix
UNPIVOT (
    SELECT snapshot_date,
        COLUMNS(* EXCLUDE (customer_unique_id, snapshot_date, customer_state, churn_label))::DOUBLE
    FROM churn_feature_matrix
) ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME feature VALUE v
