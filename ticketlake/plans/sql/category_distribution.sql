-- Items and share of items per written category.
-- DuckDB's JSON reader also accepts bare NaN or Infinity and trailing commas, which the job
-- treats as invalid JSON; this statement holds for tables without them.
WITH msg AS (
  -- One row per position: rows repeating a position are copies.
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM receipt_messages
  GROUP BY topic, "partition", "offset"
),
obj AS (
  -- Messages whose value is one JSON object.
  SELECT topic, "partition", "offset", key, CASE WHEN json_valid(t) THEN t::JSON END AS j
  FROM (SELECT *, decode(value) AS t FROM msg)
  WHERE t IS NOT NULL AND json_valid(t) AND (CASE WHEN json_valid(t) THEN json_type(t::JSON) END) = 'OBJECT'
),
receipts AS (
  SELECT topic, "partition", "offset", key,
    json_extract_string(j, '$.supermarket') AS supermarket,
    json_extract_string(j, '$.date') AS date,
    json_extract_string(j, '$.total') AS total_text,
    json_extract(j, '$.items') AS items
  FROM obj
),
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN strftime(TRY_CAST(printf('%04d-%02d-%02d', split_part(date, '-', 1)::INT, split_part(date, '-', 2)::INT,
                                    split_part(date, '-', 3)::INT) AS DATE), '%Y-%m') END AS month,
    TRY_CAST(NULLIF(regexp_extract(total_text, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS total_raw
  FROM receipts
),
heads AS (
  SELECT *, CASE WHEN isfinite(total_raw) THEN total_raw END AS total FROM dated
),
with_items AS (
  -- Receipts whose items is an array of objects (or nulls).
  SELECT * FROM heads
  WHERE json_type(items) = 'ARRAY'
    AND NOT coalesce(list_bool_or(list_transform(json_extract(items, '$[*]'), lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), false)
),
raw_lines AS (
  SELECT topic, "partition", "offset", supermarket, month, unnest(json_extract(items, '$[*]')) AS e
  FROM with_items
),
lines AS (
  SELECT topic, "partition", "offset", supermarket, month,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.category') AS category,
    json_extract_string(e, '$.total_price') AS price_text,
    TRY_CAST(NULLIF(regexp_extract(json_extract_string(e, '$.total_price'), '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS price_raw
  FROM raw_lines
),
priced AS (
  SELECT *, CASE WHEN isfinite(price_raw) THEN price_raw END AS price FROM lines
)
SELECT category, count(*)::BIGINT AS item_count, count(*) / sum(count(*)) OVER () AS share
FROM priced WHERE category IS NOT NULL GROUP BY category
