-- Distinct label rows, provider cleaned, with provider 'lakeside' and grade 3.
SELECT DISTINCT image_id, lower(trim(data_provider)) AS data_provider, isup_grade, gleason_score
FROM slides
WHERE lower(trim(data_provider)) = 'lakeside' AND isup_grade = 3
