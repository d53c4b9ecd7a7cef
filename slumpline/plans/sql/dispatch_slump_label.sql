-- Dispatch slump labels such as 4+-2 written where none is given.
SELECT seq,
       CASE
           WHEN coalesce(trim(dispatch_slump_range, ' ' || chr(160)), '') <> '' THEN dispatch_slump_range
           WHEN slump >= 0.1 AND min_slump >= 0.1 AND min_slump <= slump
               THEN CAST(CAST(round(slump) AS BIGINT) AS VARCHAR) || '+-' || CAST(CAST(round(slump - min_slump) AS BIGINT) AS VARCHAR)
           WHEN slump >= 0.1 AND max_slump >= slump
               THEN CAST(CAST(round(slump) AS BIGINT) AS VARCHAR) || '+-' || CAST(CAST(round(max_slump - slump) AS BIGINT) AS VARCHAR)
           ELSE dispatch_slump_range
       END AS dispatch_slump_range
FROM mix_lines
