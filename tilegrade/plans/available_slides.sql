-- Labelled ids that have at least one stored image at any level.
SELECT DISTINCT s.image_id
FROM slides s
WHERE s.image_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM slide_images i WHERE i.image_id = s.image_id)
