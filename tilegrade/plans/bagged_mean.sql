-- Per (model, fold, split, slide): mean valid raw score, element-wise mean logits and bag count over distinct rows.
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
)
SELECT model, fold, split, image_id, score, logits, n_bags FROM bagged
