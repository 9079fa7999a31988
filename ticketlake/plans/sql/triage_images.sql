-- Routing of every uploaded file by its leading bytes.
WITH f AS (
  SELECT path, length,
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
SELECT path, length, format,
  CASE WHEN format IN ('JPEG', 'PNG') THEN 'keep' WHEN format = 'unknown' THEN 'reject' ELSE 'convert' END AS action,
  CASE WHEN format IN ('JPEG', 'PNG') THEN format WHEN format = 'unknown' THEN NULL ELSE 'JPEG' END AS target_format
FROM f
