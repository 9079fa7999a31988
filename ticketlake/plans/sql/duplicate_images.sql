-- Content held by two or more uploaded files.
SELECT sha256(content) AS blob_id, count(*) AS n_files, list_sort(list(path)) AS paths,
  min(modificationTime) AS first_seen
FROM receipt_images
GROUP BY sha256(content)
HAVING count(*) >= 2
