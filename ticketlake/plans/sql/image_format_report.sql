-- Files and bytes per claimed extension and content format.
WITH f AS (
  SELECT length,
    lower(coalesce(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1), '')) AS extension,
    CASE
      WHEN substr(h, 1, 6) = 'FFD8FF' THEN 'JPEG'
      WHEN substr(h, 1, 16) = '89504E470D0A1A0A' THEN 'PNG'
      WHEN substr(h, 9, 16) IN (hex('ftypheic'), hex('ftypheix'), hex('ftypmif1')) THEN 'HEIF'
      WHEN substr(h, 1, 8) = hex('GIF8') THEN 'GIF'
      WHEN substr(h, 1, 8) = hex('RIFF') AND substr(h, 17, 8) = hex('WEBP') THEN 'WEBP'
      ELSE 'unknown'
    END AS format
  FROM (SELECT *, hex(content) AS h FROM receipt_images)
)
SELECT extension, format, count(*) AS n_files, sum(length)::BIGINT AS total_bytes,
  CASE format
    WHEN 'JPEG' THEN extension NOT IN ('jpg', 'jpeg')
    WHEN 'PNG' THEN extension <> 'png'
    WHEN 'HEIF' THEN extension NOT IN ('heic', 'heif')
    WHEN 'GIF' THEN extension <> 'gif'
    WHEN 'WEBP' THEN extension <> 'webp'
    ELSE extension IN ('jpg', 'jpeg', 'png', 'heic', 'heif', 'gif', 'webp')
  END AS mismatched
FROM f
GROUP BY extension, format
