-- Per regression model, validation fold and true grade: count, mean, sd, min and max of raw scores.
WITH p AS (SELECT DISTINCT * FROM predictions),
kinds AS (
  SELECT model,
         count(logits) > count(CASE WHEN prediction_raw IS NOT NULL AND NOT isnan(prediction_raw) THEN 1 END) AS clf
  FROM predictions GROUP BY model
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
)
SELECT model, fold, isup_grade, count(*) AS n, avg(score) AS mean_score, stddev_samp(score) AS sd_score,
       min(score) AS min_score, max(score) AS max_score
FROM val WHERE NOT clf AND score IS NOT NULL
GROUP BY model, fold, isup_grade
