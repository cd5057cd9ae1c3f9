-- Each labelled id with its count of distinct stored tile ranks for the primary encoder.
SELECT s.image_id, c.num_tiles
FROM (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL) s
LEFT JOIN (
  SELECT image_id, count(DISTINCT tile_rank)::INTEGER AS num_tiles
  FROM tile_features WHERE encoder = 'enc_r34_224' GROUP BY image_id
) c USING (image_id)
