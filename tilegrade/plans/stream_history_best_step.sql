-- Per run and fold: earliest step with the top validation kappa over the merged history.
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
best AS (
  SELECT run, fold,
         min(CASE WHEN val_kappa_score = top THEN step END) AS best_step,
         max(val_kappa_score) AS best_kappa,
         max(step) AS last_step
  FROM (SELECT *, max(val_kappa_score) OVER (PARTITION BY run, fold) AS top FROM merged)
  GROUP BY run, fold
)
SELECT run, fold, best_step, best_kappa FROM best
