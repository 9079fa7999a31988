-- Files an upload accepts by extension.
SELECT path, modificationTime, length, content
FROM receipt_images
WHERE regexp_matches(path, '(?i)\.(jpg|jpeg|png|heic)$')
