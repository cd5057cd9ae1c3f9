-- The training cohort: accepted labels of imaged, not excluded slides with more than 6 tiles.
WITH rows AS (
  SELECT DISTINCT image_id, lower(trim(data_provider)) AS dp, isup_grade AS g,
         regexp_replace(gleason_score, '\s', '', 'g') AS gs
  FROM slides WHERE image_id IS NOT NULL
),
pairs AS (SELECT DISTINCT image_id, g, gs FROM rows),
ok AS (
  SELECT image_id, max(g) AS g, max(gs) AS gs FROM pairs GROUP BY image_id
  HAVING count(*) = 1 AND max(g) IS NOT NULL AND max(g) BETWEEN 0 AND 5
),
prov AS (SELECT image_id, max(dp) AS dp FROM rows GROUP BY image_id),
tiles AS (
  SELECT image_id, count(DISTINCT tile_rank)::INTEGER AS num_tiles
  FROM tile_features WHERE encoder = 'enc_r34_224' GROUP BY image_id
),
cohort AS (
  SELECT o.image_id, p.dp AS data_provider, o.g AS isup_grade,
         CASE WHEN lower(o.gs) = 'negative' THEN '0+0' ELSE o.gs END AS gleason_score
  FROM ok o JOIN prov p USING (image_id)
  WHERE EXISTS (SELECT 1 FROM slide_images i WHERE i.image_id = o.image_id)
    AND NOT EXISTS (SELECT 1 FROM excluded_slides e WHERE e.image_id = o.image_id)
)
SELECT c.image_id, c.data_provider, c.isup_grade, c.gleason_score,
       CASE WHEN c.gleason_score IS NULL THEN NULL
            WHEN strpos(c.gleason_score, '+') > 0 THEN substr(c.gleason_score, 1, strpos(c.gleason_score, '+') - 1)
            ELSE c.gleason_score END AS grade_1,
       CASE WHEN strpos(c.gleason_score, '+') > 0 THEN substr(c.gleason_score, strpos(c.gleason_score, '+') + 1) END AS grade_2,
       pt.patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM marked_slides m WHERE m.image_id = c.image_id) THEN 1 ELSE 0 END::INTEGER AS marker,
       t.num_tiles
FROM cohort c
JOIN tiles t USING (image_id)
LEFT JOIN (SELECT image_id, min(patient_id) AS patient_id FROM patients GROUP BY image_id) pt USING (image_id)
WHERE t.num_tiles > 6
