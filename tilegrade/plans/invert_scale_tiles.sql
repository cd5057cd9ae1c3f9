-- Per kept tile: per-channel sum, min and max of (255 - v) / 255 (padding is 0) and the (1 + k mod 7) weighted sum.
WITH lvl AS (SELECT DISTINCT image_id, image, mask FROM slide_images WHERE level = 1),
one AS (
  SELECT image_id, any_value(image) AS image, any_value(mask) AS mask
  FROM lvl GROUP BY image_id HAVING count(*) = 1
),
dims AS (
  SELECT image_id, image.height AS h, image.width AS w, image.channels AS c, hex(image.data) AS hx,
         hex(mask.data) AS mhx, mask.channels AS mc,
         CASE WHEN image.width > image.height THEN image.width ELSE image.height END AS oh,
         CASE WHEN image.width > image.height THEN image.height ELSE image.width END AS ow
  FROM one
),
geo AS (
  SELECT *, ((16 - oh % 16) % 16) // 2 AS pt, ((16 - ow % 16) % 16) // 2 AS pl,
         oh + (16 - oh % 16) % 16 AS ph, ow + (16 - ow % 16) % 16 AS pw
  FROM dims
),
raw AS (
  SELECT image_id, h, w, c, mhx, mc, pt, pl, ph, pw,
         unnest(range(h * w * c)) AS k, unnest(regexp_extract_all(hx, '..')) AS hv
  FROM geo
),
px AS (
  SELECT image_id, c, mhx, mc, ph, pw, k % c AS ch,
         ('0x' || hv)::INTEGER AS v,
         (CASE WHEN w > h THEN (k // c) % w ELSE k // (w * c) END) + pt AS py,
         (CASE WHEN w > h THEN k // (w * c) ELSE (k // c) % w END) + pl AS pxx,
         k // c AS pix
  FROM raw
),
placed AS (
  SELECT *, (py // 16) * (pw // 16) + pxx // 16 AS grid_idx,
         ((py % 16) * 16 + pxx % 16) * c + ch AS kk,
         (255 - v) / 255.0 AS x
  FROM px
),
grid AS (
  SELECT image_id, ph, pw, unnest(range((ph // 16) * (pw // 16))) AS grid_idx FROM geo
),
agg AS (
  SELECT image_id, grid_idx, sum(255 - v) AS ink_sum, sum((kk + 1) * (255 - v)) AS deficit, count(*) AS n_values,
         [sum(x) FILTER (ch = 0), sum(x) FILTER (ch = 1), sum(x) FILTER (ch = 2)] AS xs,
         [sum(x * x) FILTER (ch = 0), sum(x * x) FILTER (ch = 1), sum(x * x) FILTER (ch = 2)] AS xxs,
         [min(x) FILTER (ch = 0), min(x) FILTER (ch = 1), min(x) FILTER (ch = 2)] AS xmin,
         [max(x) FILTER (ch = 0), max(x) FILTER (ch = 1), max(x) FILTER (ch = 2)] AS xmax,
         sum((1 + kk % 7) * x) AS wsum
  FROM placed GROUP BY image_id, grid_idx
),
tiles AS (
  SELECT g.image_id, g.grid_idx::INTEGER AS grid_idx, (g.grid_idx // (g.pw // 16))::INTEGER AS grid_row,
         (g.grid_idx % (g.pw // 16))::INTEGER AS grid_col, g.ph::INTEGER AS padded_height, g.pw::INTEGER AS padded_width,
         coalesce(a.ink_sum, 0)::BIGINT AS ink, coalesce(a.ink_sum, 0) / (768 * 255.0) AS tissue,
         (255 * 295296 - coalesce(a.deficit, 0))::BIGINT AS checksum,
         coalesce(a.n_values, 0) AS n_values, a.xs, a.xxs, a.xmin, a.xmax, coalesce(a.wsum, 0.0) AS wsum
  FROM grid g LEFT JOIN agg a USING (image_id, grid_idx)
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY image_id ORDER BY ink DESC, grid_idx) - 1)::INTEGER AS tile_rank
  FROM tiles
),
kept AS (SELECT * FROM ranked WHERE tissue > 0.03 OR tile_rank = 0)
SELECT image_id, tile_rank,
       [coalesce(xs[1], 0.0), coalesce(xs[2], 0.0), coalesce(xs[3], 0.0)] AS sum,
       CASE WHEN n_values < 768 THEN [least(coalesce(xmin[1], 0.0), 0.0), least(coalesce(xmin[2], 0.0), 0.0), least(coalesce(xmin[3], 0.0), 0.0)]
            ELSE xmin END AS min,
       CASE WHEN n_values < 768 THEN [greatest(coalesce(xmax[1], 0.0), 0.0), greatest(coalesce(xmax[2], 0.0), 0.0), greatest(coalesce(xmax[3], 0.0), 0.0)]
            ELSE xmax END AS max,
       wsum
FROM kept
