-- Model PII answers as classifications and tags, with call and parse failures marked.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_qn ORDER BY attempt DESC, responded_at DESC, response_id DESC) rn
    FROM model_responses WHERE request_kind = 'pii_classification'
  ) WHERE rn = 1
), spans AS (
  SELECT asset_qn, error,
         regexp_extract(coalesce(response_text, ''), '(?s)\{.*\}') AS span
  FROM latest
), parsed AS (
  SELECT asset_qn, error, span, CASE WHEN json_valid(span) THEN span::JSON END AS j
  FROM spans WHERE error IS NOT NULL OR span <> ''
), tabs AS (
  SELECT *, CASE WHEN json_type(j, '$.classifications') = 'ARRAY' THEN json_array_length(j, '$.classifications')
            END AS n_tables,
         CASE WHEN json_type(j, '$.classifications[0].columns') = 'ARRAY'
              THEN json_extract(j, '$.classifications[0].columns') END AS cols
  FROM parsed
), cols AS (
  SELECT asset_qn, c.i, json_extract(cols, '$[' || c.i || ']') AS c
  FROM tabs, range(0, CAST(coalesce(json_array_length(cols), 0) AS BIGINT)) c(i)
), judged AS (
  SELECT asset_qn, i, json_extract_string(c, '$.column_name') AS name,
         json_extract_string(c, '$.pi_classification_type') AS type,
         CASE json_type(c, '$.has_pii')
           WHEN 'BOOLEAN' THEN json_extract(c, '$.has_pii')::BOOLEAN
           WHEN 'VARCHAR' THEN length(json_extract_string(c, '$.has_pii')) > 0
           WHEN 'ARRAY' THEN json_array_length(c, '$.has_pii') > 0
           WHEN 'OBJECT' THEN len(json_keys(c, '$.has_pii')) > 0
           WHEN 'BIGINT' THEN json_extract(c, '$.has_pii')::DOUBLE <> 0
           WHEN 'UBIGINT' THEN json_extract(c, '$.has_pii')::DOUBLE <> 0
           WHEN 'DOUBLE' THEN json_extract(c, '$.has_pii')::DOUBLE <> 0
           ELSE false END AS truthy
  FROM cols
), counted AS (
  SELECT asset_qn, list(type ORDER BY i) AS types, list(name ORDER BY i) AS names,
         bool_or(name IS NULL) AS missing_name
  FROM judged WHERE truthy AND (type IS NULL OR type <> 'not_pii') GROUP BY asset_qn
), s AS (
  SELECT t.asset_qn,
         CASE WHEN t.error IS NOT NULL THEN 'call_error' WHEN t.j IS NULL THEN 'parse_error'
              WHEN coalesce(t.n_tables, 0) = 0 THEN 'empty'
              WHEN coalesce(c.missing_name, false) THEN 'parse_error' ELSE 'parsed' END AS status,
         coalesce(c.types, []) AS types, coalesce(c.names, []) AS names
  FROM tabs t LEFT JOIN counted c USING (asset_qn)
), r AS (
  SELECT asset_qn, status,
         CASE WHEN status = 'parsed' THEN list_filter(types, lambda x, i: CASE WHEN x IS NULL
           THEN i = list_position(list_transform(types, lambda y: y IS NULL), true)
           ELSE i = list_position(types, x) END) ELSE CAST([] AS VARCHAR[]) END AS pii_types,
         CASE WHEN status = 'parsed' THEN names ELSE CAST([] AS VARCHAR[]) END AS sensitive_columns
  FROM s
)
SELECT asset_qn, status, len(pii_types) > 0 AS has_pii, pii_types, sensitive_columns,
       CASE WHEN status = 'parsed' AND len(pii_types) > 0 THEN 'Medium' ELSE 'Low' END AS sensitivity_level,
       CASE WHEN status = 'parsed' AND len(pii_types) > 0 THEN 'Medium' ELSE 'Low' END AS confidentiality,
       CASE WHEN status = 'parsed' AND len(pii_types) > 0 THEN 'Medium' ELSE 'Low' END AS integrity,
       'Low' AS availability,
       CASE status WHEN 'parsed' THEN 0.9 WHEN 'empty' THEN 0.5 ELSE 0.0 END AS confidence,
       CASE WHEN len(pii_types) > 0 THEN list_filter([
         'PII',
         CASE WHEN list_contains(pii_types, 'name') OR list_contains(pii_types, 'contact')
                   OR list_contains(pii_types, 'location') THEN 'PDPA' END,
         CASE WHEN list_contains(pii_types, 'name') AND len(pii_types) > 1 THEN 'GDPR' END,
         CASE WHEN list_contains(pii_types, 'financial') THEN 'Financial' END,
         CASE WHEN list_contains(pii_types, 'name') OR list_contains(pii_types, 'id')
                   OR contains(lower(array_to_string(sensitive_columns, ' ')), 'customer') THEN 'Customer Data' END,
         'Sensitive'], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS tags
FROM r
