-- Exponential moving average (beta 0.1) of validation loss per run and fold, restarting after a null or zero.
WITH RECURSIVE h AS (SELECT DISTINCT * FROM train_history),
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
ordered AS (SELECT run, fold, step, val_loss, row_number() OVER (PARTITION BY run, fold ORDER BY step) AS rn FROM merged),
ema AS (
  SELECT run, fold, step, rn, val_loss AS ma FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.run, o.fold, o.step, o.rn,
         CASE WHEN o.val_loss IS NULL THEN NULL
              WHEN e.ma IS NULL OR e.ma = 0 THEN o.val_loss
              ELSE 0.1 * o.val_loss + 0.9 * e.ma END
  FROM ema e JOIN ordered o ON o.run = e.run AND o.fold = e.fold AND o.rn = e.rn + 1
)
SELECT run, fold, step, ma AS ma_val_loss FROM ema
