-- One row per labelled id: cleaned label and status, smallest patient, marked and excluded flags.
WITH rows AS (
  SELECT DISTINCT image_id, lower(trim(data_provider)) AS dp, isup_grade AS g,
         regexp_replace(gleason_score, '\s', '', 'g') AS gs
  FROM slides WHERE image_id IS NOT NULL
),
per_id AS (
  SELECT image_id,
         (SELECT count(*) FROM (SELECT DISTINCT g, gs FROM rows r2 WHERE r2.image_id = r.image_id)) AS pairs,
         max(g) AS g, max(gs) AS gs, max(dp) AS dp
  FROM rows r GROUP BY image_id
),
status AS (
  SELECT image_id, dp, g, gs,
         CASE WHEN pairs > 1 THEN 'conflict'
              WHEN g IS NULL OR g NOT BETWEEN 0 AND 5 THEN 'bad_grade'
              ELSE 'ok' END AS status
  FROM per_id
)
SELECT s.image_id, s.dp AS data_provider,
       CASE WHEN s.status = 'ok' THEN s.g END AS isup_grade,
       CASE WHEN s.status = 'ok' THEN s.gs END AS gleason_score,
       (SELECT min(patient_id) FROM patients p WHERE p.image_id = s.image_id) AS patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM marked_slides m WHERE m.image_id = s.image_id) THEN 1 ELSE 0 END::INTEGER AS marked,
       EXISTS (SELECT 1 FROM excluded_slides e WHERE e.image_id = s.image_id) AS excluded,
       s.status
FROM status s
