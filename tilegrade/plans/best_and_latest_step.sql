-- Per run and fold: earliest step with the top validation kappa, that kappa, newest checkpoint step and last logged step.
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
),
logs AS (
  SELECT DISTINCT regexp_extract(path, '^models/([^/]+)/([^/]+)/train_history\.log$', 1) AS experiment,
                  regexp_extract(path, '^models/([^/]+)/([^/]+)/train_history\.log$', 2) AS run
  FROM checkpoint_files WHERE regexp_matches(path, '^models/([^/]+)/([^/]+)/train_history\.log$')
),
ckpt AS (
  SELECT path,
         regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 1) AS experiment,
         regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 2) AS run,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 3) AS INTEGER) AS fold,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 4) AS INTEGER) AS step,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 5) AS DOUBLE) AS val_loss,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$', 7) AS DOUBLE) AS val_kappa
  FROM checkpoint_files WHERE regexp_matches(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/ckpt_([0-9]+)_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.pt$')
),
catalogue AS (
  SELECT c.*, EXISTS (SELECT 1 FROM logs l WHERE l.experiment = c.experiment AND l.run = c.run) AS has_log
  FROM ckpt c
)
SELECT b.run, b.fold, b.best_step, b.best_kappa,
       (SELECT max(step) FROM catalogue c WHERE c.run = b.run AND c.fold = b.fold) AS latest_step,
       b.last_step
FROM best b
