-- Per encoder: stored rows, exact repeats, rows without features, keys with conflicting vectors, tile keys and slides.
WITH per_key AS (
  SELECT encoder, image_id, tile_rank, count(*) AS n_rows,
         count(DISTINCT {'f': features}) AS versions,
         count(*) FILTER (features IS NULL) AS n_null,
         min(features) AS lo, max(features) AS hi
  FROM tile_features GROUP BY encoder, image_id, tile_rank
)
SELECT encoder, sum(n_rows)::BIGINT AS rows, sum(n_rows - versions)::BIGINT AS repeated_rows,
       sum(n_null)::BIGINT AS null_feature_rows, count(*) FILTER (lo <> hi) AS conflicting_keys,
       count(*) AS tile_keys, count(DISTINCT image_id) AS slides
FROM per_key GROUP BY encoder
