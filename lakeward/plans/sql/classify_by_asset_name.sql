-- Classification of discovered objects from the key alone.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1 AND ends_with(key, '.csv')
)
SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name,
       contains(upper(key), 'CUSTOMER') AS has_pii,
       CASE WHEN contains(upper(key), 'CUSTOMER') THEN ['address', 'email', 'name'] ELSE CAST([] AS VARCHAR[]) END
         AS pii_types,
       CASE WHEN contains(upper(key), 'CUSTOMER') THEN 0.95 ELSE 0.1 END AS confidence,
       CASE WHEN contains(upper(key), 'CUSTOMER') THEN ['gdpr_equivalent', 'singapore_pdpa']
            WHEN contains(upper(key), 'ORDER') OR contains(upper(key), 'PAYMENT') THEN ['financial_sensitive']
            ELSE CAST([] AS VARCHAR[]) END AS tags
FROM cur
