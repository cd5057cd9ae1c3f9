-- Per cohort slide: the 64 x 64 normalised mosaic of 16 tiles by rank (repeating), its channel sums and weighted sum.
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
kept AS (SELECT * FROM ranked WHERE tissue > 0.03 OR tile_rank = 0),
cohort AS (
WITH rows AS (
  SELECT DISTINCT image_id, lower(trim(data_provider)) AS dp, isup_grade AS g,
         regexp_replace(gleason_score, '\s', '', 'g') AS gs
  FROM slides WHERE image_id IS NOT NULL
),
pairs AS (SELECT DISTINCT image_id, g, gs FROM rows),
ok AS (
  SELECT image_id, max(g) AS g, max(gs) AS gs FROM pairs GROUP BY image_id
  HAVING count(*) = 1 AND max(g) IS NOT NULL AND max(g) BETWEEN 0 AND 5
),
prov AS (SELECT image_id, max(dp) AS dp FROM rows GROUP BY image_id),
tiles AS (
  SELECT image_id, count(DISTINCT tile_rank)::INTEGER AS num_tiles
  FROM tile_features WHERE encoder = 'enc_r34_224' GROUP BY image_id
),
cohort AS (
  SELECT o.image_id, p.dp AS data_provider, o.g AS isup_grade,
         CASE WHEN lower(o.gs) = 'negative' THEN '0+0' ELSE o.gs END AS gleason_score
  FROM ok o JOIN prov p USING (image_id)
  WHERE EXISTS (SELECT 1 FROM slide_images i WHERE i.image_id = o.image_id)
    AND NOT EXISTS (SELECT 1 FROM excluded_slides e WHERE e.image_id = o.image_id)
)
SELECT c.image_id, c.data_provider, c.isup_grade, c.gleason_score,
       CASE WHEN c.gleason_score IS NULL THEN NULL
            WHEN strpos(c.gleason_score, '+') > 0 THEN substr(c.gleason_score, 1, strpos(c.gleason_score, '+') - 1)
            ELSE c.gleason_score END AS grade_1,
       CASE WHEN strpos(c.gleason_score, '+') > 0 THEN substr(c.gleason_score, strpos(c.gleason_score, '+') + 1) END AS grade_2,
       pt.patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM marked_slides m WHERE m.image_id = c.image_id) THEN 1 ELSE 0 END::INTEGER AS marker,
       t.num_tiles
FROM cohort c
JOIN tiles t USING (image_id)
LEFT JOIN (SELECT image_id, min(patient_id) AS patient_id FROM patients GROUP BY image_id) pt USING (image_id)
WHERE t.num_tiles > 6
),
counts AS (SELECT image_id, count(*) AS m FROM kept GROUP BY image_id),
slots AS (
  SELECT c.image_id, c.m, unnest(range(16)) AS slot FROM counts c
  WHERE c.image_id IN (SELECT image_id FROM cohort)
),
prov AS (
  SELECT image_id,
         CASE WHEN count(DISTINCT lower(trim(data_provider))) = 1 AND count(*) FILTER (data_provider IS NULL) = 0
              THEN max(lower(trim(data_provider))) END AS p
  FROM slides GROUP BY image_id
),
norm AS (
  SELECT image_id,
         CASE WHEN p = 'northfield' THEN [0.12, 0.20, 0.13] ELSE [0.10, 0.18, 0.12] END AS m,
         CASE WHEN p = 'northfield' THEN [0.22, 0.27, 0.22] ELSE [0.20, 0.26, 0.21] END AS sd
  FROM (SELECT image_id FROM cohort) LEFT JOIN prov USING (image_id)
),
assigned AS (SELECT s.image_id, s.slot, s.slot % s.m AS rank FROM slots s),
pixels_in AS (
  SELECT a.image_id, a.slot, p.kk, p.ch, p.x
  FROM assigned a
  JOIN kept k ON k.image_id = a.image_id AND k.tile_rank = a.rank
  JOIN placed p ON p.image_id = k.image_id AND p.grid_idx = k.grid_idx
),
positions AS (
  SELECT image_id, slot, q, ((q // 3) // 16) AS ty, ((q // 3) % 16) AS tx, q % 3 AS ch
  FROM (SELECT image_id, slot, unnest(range(768)) AS q FROM slots)
),
mk AS (
  SELECT image_id, slot, q, ch, ((((slot // 4) * 16 + ty) * 64 + (slot % 4) * 16 + tx) * 3 + ch) AS big_k FROM positions
),
zpix AS (
  SELECT m.image_id, m.ch, m.big_k, (coalesce(p.x, 0.0) - n.m[m.ch + 1]) / n.sd[m.ch + 1] AS z
  FROM mk m JOIN norm n USING (image_id)
  LEFT JOIN pixels_in p ON p.image_id = m.image_id AND p.slot = m.slot AND p.kk = m.q
)
SELECT image_id, 64 AS height, 64 AS width, 3 AS channels,
       [sum(z) FILTER (ch = 0), sum(z) FILTER (ch = 1), sum(z) FILTER (ch = 2)] AS zsum,
       sum((1 + big_k % 7) * z) AS wsum
FROM zpix GROUP BY image_id
