-- Cumulative mean of training loss and kappa over steps per run and fold.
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
)
SELECT run, fold, step,
       avg(loss) OVER w AS cum_loss, avg(kappa_score) OVER w AS cum_kappa
FROM merged
WINDOW w AS (PARTITION BY run, fold ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
