-- uses: purchases
WITH members AS (
    SELECT customer_unique_id, date_trunc('month', min(ts))::DATE AS cohort_month
    FROM purchases GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, ts::DATE)::INT AS cohort_index,
    count(DISTINCT customer_unique_id) AS customers_n,
    cohort_size,
    customers_n / cohort_size AS retention_rate
FROM purchases JOIN members USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, cohort_index, cohort_size
