-- Labelled ids not in the exclusion list.
SELECT s.image_id
FROM (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM excluded_slides e WHERE e.image_id = s.image_id)
