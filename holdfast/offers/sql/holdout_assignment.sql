SELECT DISTINCT
    customer_unique_id,
    snapshot_date,
    (('0x' || left(md5(customer_unique_id), 8))::BIGINT % 100)::INT AS bucket,
    bucket < 15 AS control_group_flag,
    bucket >= 15 AS send_action_flag,
    CASE WHEN bucket < 15 THEN 30 END AS holdout_window_days,
    CASE WHEN bucket < 15 THEN snapshot_date + 30 END AS holdout_window_end
FROM score_feed
