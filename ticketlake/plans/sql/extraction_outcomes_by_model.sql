-- Requests per model and outcome, with the share of the model's requests.
-- DuckDB's JSON reader also accepts bare NaN or Infinity and trailing commas, which the job
-- treats as invalid JSON; this statement holds for tables without them.
WITH requests AS (
  -- One row per request: rows repeating a request id are copies.
  SELECT request_id, any_value(path) AS path, any_value(model) AS model, any_value(reply) AS reply
  FROM extraction_replies
  GROUP BY request_id
),
braced AS (
  SELECT *, NULLIF(regexp_extract(reply, '(?s)\{.*\}', 0), '') AS inner_text FROM requests
),
salvaged AS (
  SELECT request_id, path, model, reply,
    CASE WHEN json_valid(reply) THEN reply
         WHEN inner_text IS NOT NULL AND json_valid(inner_text) THEN inner_text END AS json
  FROM braced
),
classified AS (
  SELECT *,
    CASE
      WHEN reply IS NULL THEN 'extraction_failed'
      WHEN json IS NULL THEN 'no_json'
      WHEN NOT coalesce(json_type(json::JSON) = 'OBJECT' AND len(json_keys(json::JSON)) > 0, false) THEN 'empty_result'
    END AS reject_reason
  FROM salvaged
)
SELECT model, coalesce(reject_reason, 'accepted') AS outcome, count(*)::BIGINT AS n_requests,
  count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM classified
GROUP BY model, coalesce(reject_reason, 'accepted')
