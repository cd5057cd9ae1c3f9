-- Distinct slide ids from stored file names: before '.tiff', before the first '_' for '.png', else before the first '.'.
WITH names AS (
  SELECT regexp_extract(source_path, '([^/]*)$', 1) AS name FROM slide_images WHERE source_path IS NOT NULL
),
ids AS (
  SELECT CASE WHEN suffix(name, '.tiff') THEN substr(name, 1, length(name) - 5)
              WHEN suffix(name, '.png') THEN split_part(name, '_', 1)
              ELSE split_part(name, '.', 1) END AS image_id
  FROM names
)
SELECT DISTINCT image_id FROM ids WHERE length(image_id) > 0
