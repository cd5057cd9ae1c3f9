-- Models ranked by pooled validation kappa, with mean, min, max and sample sd of per-fold kappas.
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
r AS (SELECT model, fold, isup_grade AS t, prediction AS pr FROM val WHERE prediction IS NOT NULL),
seen AS (
  SELECT model, fold, x, row_number() OVER (PARTITION BY model, fold ORDER BY x) - 1 AS pos
  FROM (SELECT DISTINCT model, fold, t AS x FROM r UNION SELECT DISTINCT model, fold, pr AS x FROM r) u
),
placed AS (
  SELECT r.model, r.fold, r.t, r.pr, sa.pos::DOUBLE AS a, sb.pos::DOUBLE AS b
  FROM r r
  JOIN seen sa ON sa.model IS NOT DISTINCT FROM r.model AND sa.fold IS NOT DISTINCT FROM r.fold AND sa.x = r.t
  JOIN seen sb ON sb.model IS NOT DISTINCT FROM r.model AND sb.fold IS NOT DISTINCT FROM r.fold AND sb.x = r.pr
),
fk AS (
  SELECT model, fold, count(*) AS n,
         sum(CASE WHEN t = pr THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy,
         CASE WHEN count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b) = 0 THEN NULL
              ELSE 1 - count(*) * sum((a - b) * (a - b))
                   / (count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b)) END AS kappa
  FROM placed GROUP BY model, fold
),
pr AS (SELECT model, isup_grade AS t, prediction AS pr FROM val WHERE prediction IS NOT NULL),
ps AS (
  SELECT model, x, row_number() OVER (PARTITION BY model ORDER BY x) - 1 AS pos
  FROM (SELECT DISTINCT model, t AS x FROM pr UNION SELECT DISTINCT model, pr AS x FROM pr) u
),
pp AS (
  SELECT r.model, sa.pos::DOUBLE AS a, sb.pos::DOUBLE AS b
  FROM pr r JOIN ps sa ON sa.model = r.model AND sa.x = r.t JOIN ps sb ON sb.model = r.model AND sb.x = r.pr
),
pooled AS (
  SELECT model,
         CASE WHEN count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b) = 0 THEN NULL
              ELSE 1 - count(*) * sum((a - b) * (a - b))
                   / (count(*) * sum(a * a) + count(*) * sum(b * b) - 2 * sum(a) * sum(b)) END AS pooled_kappa
  FROM pp GROUP BY model
),
spread AS (
  SELECT model, avg(kappa) AS mean_fold_kappa, min(kappa) AS min_fold_kappa, max(kappa) AS max_fold_kappa,
         stddev_samp(kappa) AS sd_fold_kappa
  FROM fk GROUP BY model
)
SELECT p.model, (row_number() OVER (ORDER BY p.pooled_kappa DESC NULLS LAST, p.model))::INTEGER AS rank,
       p.pooled_kappa, s.mean_fold_kappa, s.min_fold_kappa, s.max_fold_kappa, s.sd_fold_kappa
FROM pooled p LEFT JOIN spread s USING (model)
