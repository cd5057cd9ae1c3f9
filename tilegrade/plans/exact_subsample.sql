-- Exactly floor(n * 0.25) ids: the lowest by the md5 draw of '42069:subsample:id' (13 hex digits / 2^52), ties by id.
WITH ids AS (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL),
drawn AS (
  SELECT image_id,
         ('0x' || substr(md5('42069:subsample:' || image_id), 1, 13))::BIGINT / pow(2, 52) AS u
  FROM ids
),
ranked AS (
  SELECT image_id, row_number() OVER (ORDER BY u, image_id) - 1 AS r, count(*) OVER () AS n FROM drawn
)
SELECT image_id FROM ranked WHERE r < floor(n * 0.25)
