-- Steps whose validation loss or kappa strictly beats every earlier non-null value.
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
flags AS (
  SELECT run, fold, step,
         coalesce(val_loss IS NOT NULL AND (min(val_loss) OVER w IS NULL OR val_loss < min(val_loss) OVER w), false) AS loss_best,
         coalesce(val_kappa_score IS NOT NULL
                  AND (max(val_kappa_score) OVER w IS NULL OR val_kappa_score > max(val_kappa_score) OVER w), false) AS kappa_best
  FROM merged
  WINDOW w AS (PARTITION BY run, fold ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run, fold, step, loss_best, kappa_best, loss_best OR kappa_best AS saves FROM flags
