-- The whole cleanup plan: keep or drop per checkpoint, cut file, fold directory and run directory; nothing is deleted.
WITH logs AS (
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
),
ranked AS (
  SELECT *, max(step) OVER (PARTITION BY experiment, run, fold) AS top,
         row_number() OVER (PARTITION BY experiment, run, fold ORDER BY step DESC, path DESC) AS recency
  FROM catalogue
),
ckpt_plan AS (
  SELECT path, 'ckpt' AS kind, experiment, run, fold, step,
         CASE WHEN has_log AND (top < 5 OR recency > 5) THEN 'drop' ELSE 'keep' END AS action,
         regexp_extract(path, '^(.*/)[^/]+$', 1) || 'coef_' || lpad(step::VARCHAR, 4, '0') || '.npy' AS cut_path,
         has_log AND top < 5 AS short
  FROM ranked
),
coef AS (
  SELECT path,
         regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/coef_([0-9]+)\.npy$', 1) AS experiment,
         regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/coef_([0-9]+)\.npy$', 2) AS run,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/coef_([0-9]+)\.npy$', 3) AS INTEGER) AS fold,
         TRY_CAST(regexp_extract(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/coef_([0-9]+)\.npy$', 4) AS INTEGER) AS step
  FROM checkpoint_files WHERE regexp_matches(path, '^models/([^/]+)/([^/]+)/fold_([0-9]+)/coef_([0-9]+)\.npy$')
),
fold_dirs AS (
  SELECT DISTINCT regexp_extract(path, '^(models/([^/]+)/([^/]+)/fold_([0-9]+))/.+$', 1) AS path,
                  regexp_extract(path, '^(models/([^/]+)/([^/]+)/fold_([0-9]+))/.+$', 2) AS experiment,
                  regexp_extract(path, '^(models/([^/]+)/([^/]+)/fold_([0-9]+))/.+$', 3) AS run,
                  TRY_CAST(regexp_extract(path, '^(models/([^/]+)/([^/]+)/fold_([0-9]+))/.+$', 4) AS INTEGER) AS fold
  FROM checkpoint_files WHERE regexp_matches(path, '^(models/([^/]+)/([^/]+)/fold_([0-9]+))/.+$')
),
fold_rows AS (
  SELECT d.path, 'fold' AS kind, d.experiment, d.run, d.fold, NULL::INTEGER AS step,
         CASE WHEN EXISTS (SELECT 1 FROM logs l WHERE l.experiment = d.experiment AND l.run = d.run)
                   AND (SELECT max(c.step) FROM catalogue c WHERE c.experiment = d.experiment AND c.run = d.run AND c.fold = d.fold) < 5
              THEN 'drop' ELSE 'keep' END AS action
  FROM fold_dirs d
),
run_dirs AS (
  SELECT DISTINCT regexp_extract(path, '^(models/([^/]+)/([^/]+))/.+$', 1) AS path,
                  regexp_extract(path, '^(models/([^/]+)/([^/]+))/.+$', 2) AS experiment,
                  regexp_extract(path, '^(models/([^/]+)/([^/]+))/.+$', 3) AS run
  FROM checkpoint_files WHERE regexp_matches(path, '^(models/([^/]+)/([^/]+))/.+$')
),
run_rows AS (
  SELECT r.path, 'run' AS kind, r.experiment, r.run, NULL::INTEGER AS fold, NULL::INTEGER AS step,
         CASE WHEN EXISTS (SELECT 1 FROM logs l WHERE l.experiment = r.experiment AND l.run = r.run)
                   AND NOT EXISTS (SELECT 1 FROM fold_rows f WHERE f.experiment = r.experiment AND f.run = r.run AND f.action = 'keep')
              THEN 'drop' ELSE 'keep' END AS action
  FROM run_dirs r
)
SELECT path, kind, experiment, run, fold, step, action FROM ckpt_plan
UNION ALL
SELECT c.path, 'coef', c.experiment, c.run, c.fold, c.step,
       CASE WHEN EXISTS (SELECT 1 FROM ckpt_plan k WHERE k.short AND k.experiment = c.experiment AND k.run = c.run AND k.fold = c.fold)
              THEN 'drop'
            WHEN EXISTS (SELECT 1 FROM ckpt_plan k WHERE k.cut_path = c.path)
              THEN CASE WHEN EXISTS (SELECT 1 FROM ckpt_plan k WHERE k.cut_path = c.path AND k.action = 'keep') THEN 'keep' ELSE 'drop' END
            ELSE 'keep' END
FROM coef c
UNION ALL
SELECT path, kind, experiment, run, fold, step, action FROM fold_rows
UNION ALL
SELECT path, kind, experiment, run, fold, step, action FROM run_rows
