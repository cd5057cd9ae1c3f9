-- Per stored (slide, level): whether a mask is present, its labelled pixel count and largest label in channel 0.
WITH rows AS (SELECT DISTINCT image_id, level, mask FROM slide_images),
vals AS (
  SELECT image_id, level, mask IS NOT NULL AS has_mask, hex(mask.data) AS mhx, mask.channels AS mc,
         coalesce(mask.height * mask.width, 0) AS n
  FROM rows
),
px AS (
  SELECT image_id, level, ('0x' || hv)::INTEGER AS v
  FROM (
    SELECT image_id, level, mc, unnest(range(n * mc)) AS q, unnest(regexp_extract_all(mhx, '..')) AS hv
    FROM vals WHERE has_mask
  ) WHERE q % mc = 0
),
per_row AS (
  SELECT v.image_id, v.level, v.has_mask,
         (SELECT count(*) FILTER (x.v > 0) FROM px x WHERE x.image_id = v.image_id AND x.level = v.level) AS labelled,
         (SELECT coalesce(max(x.v), 0) FROM px x WHERE x.image_id = v.image_id AND x.level = v.level) AS top
  FROM vals v
)
SELECT image_id, level, bool_or(has_mask) AS has_mask, max(labelled)::BIGINT AS labelled_pixels, max(top)::INTEGER AS max_label
FROM per_row GROUP BY image_id, level
