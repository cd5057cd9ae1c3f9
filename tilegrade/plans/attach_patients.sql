-- Each labelled id with the smallest non-null patient listed for it.
SELECT s.image_id, p.patient_id
FROM (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL) s
LEFT JOIN (SELECT image_id, min(patient_id) AS patient_id FROM patients GROUP BY image_id) p USING (image_id)
