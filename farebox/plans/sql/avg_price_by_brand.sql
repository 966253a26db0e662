WITH p AS (
  SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS product FROM product_docs
), b AS (
  SELECT CASE WHEN json_exists(product, '$.brand') THEN json_extract_string(product, '$.brand')
              ELSE 'N/A' END AS brand,
         CAST(TRY_CAST(json_extract_string(product, '$.price') AS DECIMAL(20,6)) * 1000000 AS HUGEINT) AS micros
  FROM p
), s AS (
  SELECT brand, sum(micros) AS total, count(micros) AS n FROM b GROUP BY brand
)
SELECT brand,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST((200 * total + n * 1000000) // (2 * n * 1000000) AS DOUBLE) / 100.0 END AS avg_price
FROM s
ORDER BY avg_price DESC NULLS LAST, brand ASC NULLS LAST
