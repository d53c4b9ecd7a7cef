-- Catalog mixes with at least one tested batch (same tenant and name code), which a purge must keep.
SELECT m.mix_id, count(*) AS tested_batches
FROM catalog_mixes m
JOIN catalog_mixes b ON b.tenant = m.tenant AND b.name_code = m.name_code AND b.kind = 'batch' AND b.test_count > 0
WHERE m.kind = 'mix'
GROUP BY m.mix_id
