-- Cohort slides with the primary model's validation grade from the smallest fold that scored them.
WITH p AS (SELECT DISTINCT * FROM predictions WHERE model = 'reg_r34_224'),
kinds AS (
  SELECT model,
         count(logits) > count(CASE WHEN prediction_raw IS NOT NULL AND NOT isnan(prediction_raw) THEN 1 END) AS clf
  FROM predictions WHERE model = 'reg_r34_224' GROUP BY model
),
bagged AS (
  SELECT model, fold, split, image_id,
         avg(CASE WHEN prediction_raw IS NOT NULL AND NOT isnan(prediction_raw) THEN prediction_raw END) AS score,
         CASE WHEN count(logits) > 0 AND min(len(logits)) = max(len(logits)) THEN
           list_slice([sum(logits[1]) / count(logits), sum(logits[2]) / count(logits), sum(logits[3]) / count(logits),
                       sum(logits[4]) / count(logits), sum(logits[5]) / count(logits), sum(logits[6]) / count(logits)],
                      1, max(len(logits)))
         END AS logits,
         count(DISTINCT bag)::INTEGER AS n_bags
  FROM p GROUP BY model, fold, split, image_id
),
graded AS (
  SELECT b.*, k.clf,
         CASE WHEN k.clf THEN
                CASE WHEN b.logits IS NOT NULL AND len(b.logits) > 0
                     THEN (list_position(b.logits, list_max(b.logits)) - 1)::INTEGER END
              WHEN b.score IS NULL OR isnan(b.score) THEN NULL
              WHEN b.score < 0.5 THEN 0 WHEN b.score < 1.5 THEN 1 WHEN b.score < 2.5 THEN 2
              WHEN b.score < 3.5 THEN 3 WHEN b.score < 4.5 THEN 4 ELSE 5 END::INTEGER AS prediction
  FROM bagged b LEFT JOIN kinds k USING (model)
),
lrows AS (
  SELECT DISTINCT image_id, lower(trim(data_provider)) AS dp, isup_grade AS g,
         regexp_replace(gleason_score, '\s', '', 'g') AS gs
  FROM slides WHERE image_id IS NOT NULL
),
lpairs AS (SELECT DISTINCT image_id, g, gs FROM lrows),
labels AS (
  SELECT o.image_id, o.g AS isup_grade, pr.dp AS data_provider
  FROM (SELECT image_id, max(g) AS g FROM lpairs GROUP BY image_id
        HAVING count(*) = 1 AND max(g) IS NOT NULL AND max(g) BETWEEN 0 AND 5) o
  JOIN (SELECT image_id, max(dp) AS dp FROM lrows GROUP BY image_id) pr USING (image_id)
),
val AS (
  SELECT g.model, g.fold, g.image_id, g.score, g.logits, g.clf, g.prediction, l.isup_grade, l.data_provider
  FROM graded g JOIN labels l USING (image_id)
  WHERE g.split = 'val'
),
cohort AS (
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
),
firstval AS (
  SELECT image_id, fold, prediction FROM (
    SELECT image_id, fold, prediction, row_number() OVER (PARTITION BY image_id ORDER BY fold) AS rn
    FROM graded WHERE split = 'val'
  ) WHERE rn = 1
)
SELECT c.image_id, c.isup_grade, f.fold, f.prediction, f.prediction IS NOT NULL AS matched
FROM cohort c LEFT JOIN firstval f USING (image_id)
