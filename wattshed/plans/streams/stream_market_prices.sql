WITH messages AS (
    SELECT DISTINCT partition_id, message_offset, TRY_CAST(payload AS JSON) AS j
    FROM price_messages WHERE topic = 'market.prices'
), prices AS (
    SELECT j->>'node' AS node, TRY_CAST(j->>'time' AS TIMESTAMPTZ) AS time, j->>'region' AS region,
           TRY_CAST(j->>'price' AS DOUBLE) AS price, TRY_CAST(j->>'published_at' AS TIMESTAMPTZ) AS published_at
    FROM messages
    WHERE json_type(j, '$.node') = 'VARCHAR' AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(j, '$.region'), 'NULL') IN ('NULL', 'VARCHAR')
      AND regexp_full_match(j->>'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      AND regexp_full_match(j->>'published_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
)
SELECT *, count(*) OVER (PARTITION BY node) AS message_count
FROM prices WHERE time IS NOT NULL AND published_at IS NOT NULL AND isfinite(price)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY time DESC, published_at DESC, price DESC, region NULLS LAST) = 1
