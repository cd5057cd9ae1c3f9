-- Holdout report: counts per model, provider or 'all', truth and grade, with the group's accuracy and kappa.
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
),
hp AS (
  SELECT DISTINCT model, fold, bag, image_id, prediction_raw,
         CASE WHEN logits IS NOT NULL AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) THEN logits END AS logits
  FROM (SELECT DISTINCT * FROM predictions WHERE split = 'test')
),
hb AS (
  SELECT model, image_id,
         avg(CASE WHEN prediction_raw IS NOT NULL AND NOT isnan(prediction_raw) THEN prediction_raw END) AS score,
         CASE WHEN count(logits) > 0 AND min(len(logits)) = max(len(logits)) THEN
           list_slice([sum(logits[1]) / count(logits), sum(logits[2]) / count(logits), sum(logits[3]) / count(logits),
                       sum(logits[4]) / count(logits), sum(logits[5]) / count(logits), sum(logits[6]) / count(logits)],
                      1, max(len(logits)))
         END AS logits
  FROM (SELECT model, image_id, prediction_raw, logits FROM hp)
  GROUP BY model, image_id
),
holdout AS (
  SELECT h.model, h.image_id, l.isup_grade, l.data_provider,
         CASE WHEN k.clf THEN
                CASE WHEN h.logits IS NOT NULL AND len(h.logits) > 0
                     THEN (list_position(h.logits, list_max(h.logits)) - 1)::INTEGER END
              WHEN h.score IS NULL OR isnan(h.score) THEN NULL
              WHEN h.score < 0.5 THEN 0 WHEN h.score < 1.5 THEN 1 WHEN h.score < 2.5 THEN 2
              WHEN h.score < 3.5 THEN 3 WHEN h.score < 4.5 THEN 4 ELSE 5 END::INTEGER AS prediction
  FROM hb h LEFT JOIN kinds k USING (model) JOIN labels l USING (image_id)
),
r AS (
  SELECT h.model, u.dp AS data_provider, h.isup_grade AS t, h.prediction AS pr
  FROM holdout h, (SELECT unnest([h.data_provider, 'all']) AS dp) u
  WHERE h.prediction IS NOT NULL AND u.dp IS NOT NULL
),
seen AS (
  SELECT model, data_provider, x, row_number() OVER (PARTITION BY model, data_provider ORDER BY x) - 1 AS pos
  FROM (SELECT DISTINCT model, data_provider, t AS x FROM r UNION SELECT DISTINCT model, data_provider, pr AS x FROM r) u
),
placed AS (
  SELECT r.model, r.data_provider, r.t, r.pr, sa.pos::DOUBLE AS a, sb.pos::DOUBLE AS b
  FROM r r
  JOIN seen sa ON sa.model IS NOT DISTINCT FROM r.model AND sa.data_provider IS NOT DISTINCT FROM r.data_provider AND sa.x = r.t
  JOIN seen sb ON sb.model IS NOT DISTINCT FROM r.model AND sb.data_provider IS NOT DISTINCT FROM r.data_provider AND sb.x = r.pr
),
kappa AS (
  SELECT model, data_provider, count(*) AS n,
         sum(CASE WHEN t = pr THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy,
         CASE WHEN count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b) = 0 THEN NULL
              ELSE 1 - count(*) * sum((a - b) * (a - b))
                   / (count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b)) END AS kappa
  FROM placed GROUP BY model, data_provider
),
cells AS (SELECT model, data_provider, t, pr, count(*) AS n FROM r GROUP BY model, data_provider, t, pr)
SELECT c.model, c.data_provider, c.t AS isup_grade, c.pr AS prediction, c.n, k.accuracy, k.kappa
FROM cells c JOIN kappa k USING (model, data_provider)
