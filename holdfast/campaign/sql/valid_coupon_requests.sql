-- The requests that get a coupon; which code each gets is left open.
-- uses: request_objects
WITH fields AS (
    SELECT
        request_id,
        [trim(v) FOR v IN (j ->> ['customer_unique_id', 'customer_id']) IF trim(v) <> ''][1]
            AS customer_unique_id,
        upper([trim(v) FOR v IN (j ->> ['risk_tier', 'risk_level']) IF trim(v) <> ''][1]) AS risk_tier,
        try_cast(j ->> 'discount_pct' AS DOUBLE) AS discount_pct,
        received_at AS created_at
    FROM request_objects WHERE endpoint = 'coupon'
)
SELECT * REPLACE (round(discount_pct, 2) AS discount_pct)
FROM fields
WHERE customer_unique_id IS NOT NULL AND risk_tier IN ('HIGH', 'MEDIUM', 'LOW')
    AND fields.discount_pct BETWEEN 0 AND 100
