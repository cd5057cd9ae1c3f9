-- The ceil(n * 0.25) smallest labelled ids in byte order.
WITH ids AS (SELECT DISTINCT image_id FROM slides WHERE image_id IS NOT NULL),
ranked AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS r, count(*) OVER () AS n FROM ids)
SELECT image_id FROM ranked WHERE r < ceil(n * 0.25)
