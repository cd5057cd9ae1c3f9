-- Per encoder and slide: generalised mean (p = 3, eps = 1e-6) per dimension over its tiles.
WITH tiles AS (
  SELECT encoder, image_id, tile_rank, min(features) AS features
  FROM (SELECT DISTINCT * FROM tile_features WHERE features IS NOT NULL)
  GROUP BY encoder, image_id, tile_rank
  HAVING min(features) = max(features)
)
SELECT encoder, image_id, [pow(avg(pow(greatest(features[1]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[2]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[3]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[4]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[5]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[6]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[7]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[8]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[9]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[10]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[11]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[12]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[13]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[14]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[15]::DOUBLE, 1e-6), 3)), 1.0 / 3), pow(avg(pow(greatest(features[16]::DOUBLE, 1e-6), 3)), 1.0 / 3)] AS gem FROM tiles GROUP BY encoder, image_id
