-- Checkpoint paths parsed into experiment, run, fold, step, validation loss and kappa, with whether the run has a log.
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
)
SELECT path, experiment, run, fold, step, val_loss, val_kappa, has_log FROM catalogue
