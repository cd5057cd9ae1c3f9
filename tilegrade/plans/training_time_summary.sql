-- Per run and fold: distinct steps, logged rows, redone rows, merged seconds and wall span.
WITH h AS (SELECT DISTINCT * FROM train_history),
merged AS (
  SELECT run, fold, step, loss, kappa_score, val_loss, val_kappa_score, elapsed_time, lr, logged_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run, fold, step
      ORDER BY logged_at DESC, (val_kappa_score IS NOT NULL) DESC, val_kappa_score DESC NULLS LAST,
               loss DESC NULLS LAST, kappa_score DESC NULLS LAST, val_loss DESC NULLS LAST,
               elapsed_time DESC NULLS LAST, lr DESC NULLS LAST) AS rn
    FROM h
  ) WHERE rn = 1
),
counts AS (
  SELECT run, fold, count(DISTINCT step) AS steps, count(*) AS logged,
         floor((epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1000000)::BIGINT AS span
  FROM h GROUP BY run, fold
),
secs AS (SELECT run, fold, sum(elapsed_time)::BIGINT AS seconds FROM merged GROUP BY run, fold)
SELECT c.run, c.fold, c.steps, c.logged, c.logged - c.steps AS redone, s.seconds, c.span
FROM counts c LEFT JOIN secs s USING (run, fold)
