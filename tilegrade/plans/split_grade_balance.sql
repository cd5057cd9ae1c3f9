-- Distinct slides per model, fold, split and true grade (null for slides without a clean label), and their share.
WITH lrows AS (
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
rows AS (SELECT DISTINCT model, fold, split, image_id FROM predictions),
counts AS (
  SELECT r.model, r.fold, r.split, l.isup_grade, count(*) AS n
  FROM rows r LEFT JOIN labels l USING (image_id) GROUP BY r.model, r.fold, r.split, l.isup_grade
)
SELECT model, fold, split, isup_grade, n, n / sum(n) OVER (PARTITION BY model, fold, split) AS share FROM counts
