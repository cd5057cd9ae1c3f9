-- Slides pooled under both encoders, vectors concatenated in branch order.
WITH tiles AS (
  SELECT encoder, image_id, tile_rank, min(features) AS features
  FROM (SELECT DISTINCT * FROM tile_features WHERE features IS NOT NULL)
  GROUP BY encoder, image_id, tile_rank
  HAVING min(features) = max(features)
),
pooled AS (
  SELECT encoder, image_id, count(*)::INTEGER AS n_tiles, [max(features[1]::DOUBLE), max(features[2]::DOUBLE), max(features[3]::DOUBLE), max(features[4]::DOUBLE), max(features[5]::DOUBLE), max(features[6]::DOUBLE), max(features[7]::DOUBLE), max(features[8]::DOUBLE), max(features[9]::DOUBLE), max(features[10]::DOUBLE), max(features[11]::DOUBLE), max(features[12]::DOUBLE), max(features[13]::DOUBLE), max(features[14]::DOUBLE), max(features[15]::DOUBLE), max(features[16]::DOUBLE), avg(features[1]::DOUBLE), avg(features[2]::DOUBLE), avg(features[3]::DOUBLE), avg(features[4]::DOUBLE), avg(features[5]::DOUBLE), avg(features[6]::DOUBLE), avg(features[7]::DOUBLE), avg(features[8]::DOUBLE), avg(features[9]::DOUBLE), avg(features[10]::DOUBLE), avg(features[11]::DOUBLE), avg(features[12]::DOUBLE), avg(features[13]::DOUBLE), avg(features[14]::DOUBLE), avg(features[15]::DOUBLE), avg(features[16]::DOUBLE)] AS pooled
  FROM tiles GROUP BY encoder, image_id
)
SELECT a.image_id, list_concat(a.pooled, b.pooled) AS features
FROM pooled a JOIN pooled b ON a.image_id = b.image_id
WHERE a.encoder = 'enc_r34_224' AND b.encoder = 'enc_r50_300'
