-- Per encoder and slide: a fixed two-layer ReLU head applied to the pooled vector.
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
SELECT encoder, image_id, greatest(0.0, pooled[1] * (-0.2) + pooled[2] * (-0.1) + pooled[3] * (0.0) + pooled[4] * (0.1) + pooled[5] * (0.2) + pooled[6] * (0.3) + pooled[7] * (-0.3) + pooled[8] * (-0.2) + pooled[9] * (-0.1) + pooled[10] * (0.0) + pooled[11] * (0.1) + pooled[12] * (0.2) + pooled[13] * (0.3) + pooled[14] * (-0.3) + pooled[15] * (-0.2) + pooled[16] * (-0.1) + pooled[17] * (0.0) + pooled[18] * (0.1) + pooled[19] * (0.2) + pooled[20] * (0.3) + pooled[21] * (-0.3) + pooled[22] * (-0.2) + pooled[23] * (-0.1) + pooled[24] * (0.0) + pooled[25] * (0.1) + pooled[26] * (0.2) + pooled[27] * (0.3) + pooled[28] * (-0.3) + pooled[29] * (-0.2) + pooled[30] * (-0.1) + pooled[31] * (0.0) + pooled[32] * (0.1)) * (0.0) + greatest(0.0, pooled[1] * (-0.1) + pooled[2] * (0.1) + pooled[3] * (0.3) + pooled[4] * (-0.2) + pooled[5] * (0.0) + pooled[6] * (0.2) + pooled[7] * (-0.3) + pooled[8] * (-0.1) + pooled[9] * (0.1) + pooled[10] * (0.3) + pooled[11] * (-0.2) + pooled[12] * (0.0) + pooled[13] * (0.2) + pooled[14] * (-0.3) + pooled[15] * (-0.1) + pooled[16] * (0.1) + pooled[17] * (0.3) + pooled[18] * (-0.2) + pooled[19] * (0.0) + pooled[20] * (0.2) + pooled[21] * (-0.3) + pooled[22] * (-0.1) + pooled[23] * (0.1) + pooled[24] * (0.3) + pooled[25] * (-0.2) + pooled[26] * (0.0) + pooled[27] * (0.2) + pooled[28] * (-0.3) + pooled[29] * (-0.1) + pooled[30] * (0.1) + pooled[31] * (0.3) + pooled[32] * (-0.2)) * (0.5) + greatest(0.0, pooled[1] * (0.0) + pooled[2] * (0.3) + pooled[3] * (-0.1) + pooled[4] * (0.2) + pooled[5] * (-0.2) + pooled[6] * (0.1) + pooled[7] * (-0.3) + pooled[8] * (0.0) + pooled[9] * (0.3) + pooled[10] * (-0.1) + pooled[11] * (0.2) + pooled[12] * (-0.2) + pooled[13] * (0.1) + pooled[14] * (-0.3) + pooled[15] * (0.0) + pooled[16] * (0.3) + pooled[17] * (-0.1) + pooled[18] * (0.2) + pooled[19] * (-0.2) + pooled[20] * (0.1) + pooled[21] * (-0.3) + pooled[22] * (0.0) + pooled[23] * (0.3) + pooled[24] * (-0.1) + pooled[25] * (0.2) + pooled[26] * (-0.2) + pooled[27] * (0.1) + pooled[28] * (-0.3) + pooled[29] * (0.0) + pooled[30] * (0.3) + pooled[31] * (-0.1) + pooled[32] * (0.2)) * (1.0) + greatest(0.0, pooled[1] * (0.1) + pooled[2] * (-0.2) + pooled[3] * (0.2) + pooled[4] * (-0.1) + pooled[5] * (0.3) + pooled[6] * (0.0) + pooled[7] * (-0.3) + pooled[8] * (0.1) + pooled[9] * (-0.2) + pooled[10] * (0.2) + pooled[11] * (-0.1) + pooled[12] * (0.3) + pooled[13] * (0.0) + pooled[14] * (-0.3) + pooled[15] * (0.1) + pooled[16] * (-0.2) + pooled[17] * (0.2) + pooled[18] * (-0.1) + pooled[19] * (0.3) + pooled[20] * (0.0) + pooled[21] * (-0.3) + pooled[22] * (0.1) + pooled[23] * (-0.2) + pooled[24] * (0.2) + pooled[25] * (-0.1) + pooled[26] * (0.3) + pooled[27] * (0.0) + pooled[28] * (-0.3) + pooled[29] * (0.1) + pooled[30] * (-0.2) + pooled[31] * (0.2) + pooled[32] * (-0.1)) * (0.0) + greatest(0.0, pooled[1] * (0.2) + pooled[2] * (0.0) + pooled[3] * (-0.2) + pooled[4] * (0.3) + pooled[5] * (0.1) + pooled[6] * (-0.1) + pooled[7] * (-0.3) + pooled[8] * (0.2) + pooled[9] * (0.0) + pooled[10] * (-0.2) + pooled[11] * (0.3) + pooled[12] * (0.1) + pooled[13] * (-0.1) + pooled[14] * (-0.3) + pooled[15] * (0.2) + pooled[16] * (0.0) + pooled[17] * (-0.2) + pooled[18] * (0.3) + pooled[19] * (0.1) + pooled[20] * (-0.1) + pooled[21] * (-0.3) + pooled[22] * (0.2) + pooled[23] * (0.0) + pooled[24] * (-0.2) + pooled[25] * (0.3) + pooled[26] * (0.1) + pooled[27] * (-0.1) + pooled[28] * (-0.3) + pooled[29] * (0.2) + pooled[30] * (0.0) + pooled[31] * (-0.2) + pooled[32] * (0.3)) * (0.5) + greatest(0.0, pooled[1] * (0.3) + pooled[2] * (0.2) + pooled[3] * (0.1) + pooled[4] * (0.0) + pooled[5] * (-0.1) + pooled[6] * (-0.2) + pooled[7] * (-0.3) + pooled[8] * (0.3) + pooled[9] * (0.2) + pooled[10] * (0.1) + pooled[11] * (0.0) + pooled[12] * (-0.1) + pooled[13] * (-0.2) + pooled[14] * (-0.3) + pooled[15] * (0.3) + pooled[16] * (0.2) + pooled[17] * (0.1) + pooled[18] * (0.0) + pooled[19] * (-0.1) + pooled[20] * (-0.2) + pooled[21] * (-0.3) + pooled[22] * (0.3) + pooled[23] * (0.2) + pooled[24] * (0.1) + pooled[25] * (0.0) + pooled[26] * (-0.1) + pooled[27] * (-0.2) + pooled[28] * (-0.3) + pooled[29] * (0.3) + pooled[30] * (0.2) + pooled[31] * (0.1) + pooled[32] * (0.0)) * (1.0) + greatest(0.0, pooled[1] * (-0.3) + pooled[2] * (-0.3) + pooled[3] * (-0.3) + pooled[4] * (-0.3) + pooled[5] * (-0.3) + pooled[6] * (-0.3) + pooled[7] * (-0.3) + pooled[8] * (-0.3) + pooled[9] * (-0.3) + pooled[10] * (-0.3) + pooled[11] * (-0.3) + pooled[12] * (-0.3) + pooled[13] * (-0.3) + pooled[14] * (-0.3) + pooled[15] * (-0.3) + pooled[16] * (-0.3) + pooled[17] * (-0.3) + pooled[18] * (-0.3) + pooled[19] * (-0.3) + pooled[20] * (-0.3) + pooled[21] * (-0.3) + pooled[22] * (-0.3) + pooled[23] * (-0.3) + pooled[24] * (-0.3) + pooled[25] * (-0.3) + pooled[26] * (-0.3) + pooled[27] * (-0.3) + pooled[28] * (-0.3) + pooled[29] * (-0.3) + pooled[30] * (-0.3) + pooled[31] * (-0.3) + pooled[32] * (-0.3)) * (0.0) + greatest(0.0, pooled[1] * (-0.2) + pooled[2] * (-0.1) + pooled[3] * (0.0) + pooled[4] * (0.1) + pooled[5] * (0.2) + pooled[6] * (0.3) + pooled[7] * (-0.3) + pooled[8] * (-0.2) + pooled[9] * (-0.1) + pooled[10] * (0.0) + pooled[11] * (0.1) + pooled[12] * (0.2) + pooled[13] * (0.3) + pooled[14] * (-0.3) + pooled[15] * (-0.2) + pooled[16] * (-0.1) + pooled[17] * (0.0) + pooled[18] * (0.1) + pooled[19] * (0.2) + pooled[20] * (0.3) + pooled[21] * (-0.3) + pooled[22] * (-0.2) + pooled[23] * (-0.1) + pooled[24] * (0.0) + pooled[25] * (0.1) + pooled[26] * (0.2) + pooled[27] * (0.3) + pooled[28] * (-0.3) + pooled[29] * (-0.2) + pooled[30] * (-0.1) + pooled[31] * (0.0) + pooled[32] * (0.1)) * (0.5) AS score FROM pooled
