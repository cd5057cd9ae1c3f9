-- Labelled ids with strictly more than 6 stored tiles.
SELECT s.image_id, c.num_tiles
FROM (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL) s
JOIN (
  SELECT image_id, count(DISTINCT tile_rank)::INTEGER AS num_tiles
  FROM tile_features WHERE encoder = 'enc_r34_224' GROUP BY image_id
) c USING (image_id)
WHERE c.num_tiles > 6
