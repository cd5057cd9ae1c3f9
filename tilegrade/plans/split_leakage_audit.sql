-- Patients whose slides take two or more roles (test or val:fold) within one model's predictions.
WITH roles AS (
  SELECT DISTINCT model, image_id, CASE WHEN split = 'test' THEN 'test' ELSE 'val:' || fold::VARCHAR END AS role
  FROM predictions WHERE split IN ('val', 'test')
),
pt AS (SELECT image_id, min(patient_id) AS patient_id FROM patients GROUP BY image_id HAVING min(patient_id) IS NOT NULL),
audit AS (
  SELECT r.model, p.patient_id, list_sort(list(DISTINCT r.role)) AS roles, count(DISTINCT r.image_id) AS n_slides
  FROM roles r JOIN pt p USING (image_id) GROUP BY r.model, p.patient_id
)
SELECT model, patient_id, roles, n_slides FROM audit WHERE len(roles) >= 2
