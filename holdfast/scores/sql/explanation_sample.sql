SELECT
    (row_number() OVER (
        ORDER BY md5('42|' || customer_unique_id || '|' || strftime(snapshot_date, '%Y%m%d')), feed_row_id
    ))::INT AS sample_rank,
    *
FROM (SELECT customer_unique_id, snapshot_date, min(feed_row_id) AS feed_row_id FROM score_feed GROUP BY ALL)
QUALIFY sample_rank <= 5000
