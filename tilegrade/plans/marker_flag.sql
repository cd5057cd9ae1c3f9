-- Each labelled id flagged 1 when it is in the pen-marked list.
SELECT s.image_id,
       CASE WHEN EXISTS (SELECT 1 FROM marked_slides m WHERE m.image_id = s.image_id) THEN 1 ELSE 0 END::INTEGER AS marker
FROM (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL) s
