-- Per model: rows, exact repeats, rows without output, bad logit rows, rows without a clean label, slides.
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
width AS (SELECT max(len(logits)) AS w FROM predictions),
per_row AS (
  SELECT model, image_id, prediction_raw, logits, count(*) AS copies
  FROM predictions GROUP BY model, fold, split, bag, image_id, prediction_raw, logits
)
SELECT p.model, sum(copies)::BIGINT AS rows, sum(copies - 1)::BIGINT AS repeated_rows,
       sum(CASE WHEN (prediction_raw IS NULL OR isnan(prediction_raw)) AND logits IS NULL THEN copies ELSE 0 END)::BIGINT
         AS rows_without_output,
       sum(CASE WHEN logits IS NOT NULL AND (len(logits) <> (SELECT w FROM width)
                     OR list_bool_or(list_transform(logits, lambda x: isnan(x)))) THEN copies ELSE 0 END)::BIGINT
         AS bad_logit_rows,
       sum(CASE WHEN l.image_id IS NULL THEN copies ELSE 0 END)::BIGINT AS unlabelled_rows,
       count(DISTINCT p.image_id) AS slides
FROM per_row p LEFT JOIN labels l USING (image_id)
GROUP BY p.model
