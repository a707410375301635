-- One settled answer per (asset, kind): greatest attempt, then responded_at, then response_id.
SELECT asset_qn, request_kind, response_id,
       CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status, response_text, error, attempts
FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_qn, request_kind
                               ORDER BY attempt DESC, responded_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY asset_qn, request_kind) AS attempts
  FROM model_responses
) WHERE rn = 1
