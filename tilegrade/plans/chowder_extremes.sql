-- Per encoder and slide: the four highest then four lowest tile scores (mean of features), descending.
WITH tiles AS (
  SELECT encoder, image_id, tile_rank, min(features) AS features
  FROM (SELECT DISTINCT * FROM tile_features WHERE features IS NOT NULL)
  GROUP BY encoder, image_id, tile_rank
  HAVING min(features) = max(features)
),
scored AS (SELECT encoder, image_id, features[1]::DOUBLE * 0.0625 + features[2]::DOUBLE * 0.0625 + features[3]::DOUBLE * 0.0625 + features[4]::DOUBLE * 0.0625 + features[5]::DOUBLE * 0.0625 + features[6]::DOUBLE * 0.0625 + features[7]::DOUBLE * 0.0625 + features[8]::DOUBLE * 0.0625 + features[9]::DOUBLE * 0.0625 + features[10]::DOUBLE * 0.0625 + features[11]::DOUBLE * 0.0625 + features[12]::DOUBLE * 0.0625 + features[13]::DOUBLE * 0.0625 + features[14]::DOUBLE * 0.0625 + features[15]::DOUBLE * 0.0625 + features[16]::DOUBLE * 0.0625 AS s FROM tiles),
sorted AS (SELECT encoder, image_id, list_sort(list(s), 'DESC') AS ss, count(*) AS n FROM scored GROUP BY encoder, image_id)
SELECT encoder, image_id, CASE WHEN n >= 4 THEN list_concat(ss[1:4], ss[n - 3:n]) END AS extremes FROM sorted
