-- Each distinct label row with its Gleason score cleaned, 'negative' rewritten as 0+0, and split at the first '+'.
WITH rows AS (SELECT DISTINCT * FROM slides),
cleaned AS (
  SELECT image_id, data_provider, isup_grade,
         CASE WHEN lower(regexp_replace(gleason_score, '\s', '', 'g')) = 'negative' THEN '0+0'
              ELSE regexp_replace(gleason_score, '\s', '', 'g') END AS gs
  FROM rows
)
SELECT image_id, data_provider, isup_grade, gs AS gleason_score,
       CASE WHEN gs IS NULL THEN NULL WHEN strpos(gs, '+') > 0 THEN substr(gs, 1, strpos(gs, '+') - 1) ELSE gs END AS grade_1,
       CASE WHEN strpos(gs, '+') > 0 THEN substr(gs, strpos(gs, '+') + 1) END AS grade_2
FROM cleaned
