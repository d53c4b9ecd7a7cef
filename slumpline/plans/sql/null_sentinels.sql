-- Placeholder header values on mix lines replaced with nulls.
SELECT seq,
       CASE WHEN (min_air_content IS NULL AND max_air_content IS NULL) OR (round(min_air_content) <= 0 AND round(max_air_content) <= 0) THEN NULL ELSE min_air_content END AS min_air_content,
       CASE WHEN (min_air_content IS NULL AND max_air_content IS NULL) OR (round(min_air_content) <= 0 AND round(max_air_content) <= 0) THEN NULL ELSE max_air_content END AS max_air_content,
       CASE WHEN (min_slump IS NULL AND max_slump IS NULL) OR (round(min_slump) <= 0 AND round(max_slump) <= 0) THEN NULL ELSE min_slump END AS min_slump,
       CASE WHEN (min_slump IS NULL AND max_slump IS NULL) OR (round(min_slump) <= 0 AND round(max_slump) <= 0) THEN NULL ELSE max_slump END AS max_slump,
       CASE WHEN slump <= 0 THEN NULL ELSE slump END AS slump,
       CASE WHEN max_load_size <= 0 THEN NULL ELSE max_load_size END AS max_load_size,
       CASE WHEN sack_content <= 0 THEN NULL ELSE sack_content END AS sack_content,
       CASE WHEN price < 0 THEN NULL ELSE price END AS price,
       CASE WHEN strength IN (0, 1) THEN NULL ELSE strength END AS strength,
       CASE WHEN strength IN (0, 1) THEN NULL ELSE strength_age END AS strength_age
FROM mix_lines
