-- Stored tags of ACTIVE assets mapped to display tags; PII added when a personal-data id is present.
WITH t AS (
  SELECT guid, qualified_name, unnest(coalesce(tags, [])) AS tag FROM catalog_assets WHERE status = 'ACTIVE'
), mapped AS (
  SELECT guid, qualified_name,
    CASE tag
      WHEN 'singapore_pdpa' THEN 'PDPA' WHEN 'indonesia_pp71' THEN 'Sensitive' WHEN 'hr_restricted' THEN 'Sensitive'
      WHEN 'gdpr_equivalent' THEN 'GDPR' WHEN 'financial_sensitive' THEN 'Financial'
      WHEN 'transaction_audit' THEN 'Financial' WHEN 'customer_data' THEN 'Customer Data'
      ELSE CASE WHEN tag IN ('PDPA', 'Sensitive', 'GDPR', 'Financial', 'Customer Data', 'PII',
                             'Personal Information') THEN tag END
    END AS tag
  FROM t
  UNION ALL
  SELECT guid, qualified_name, 'PII' FROM t WHERE tag IN ('singapore_pdpa', 'indonesia_pp71', 'gdpr_equivalent')
)
SELECT DISTINCT guid, qualified_name, tag FROM mapped WHERE tag IS NOT NULL
