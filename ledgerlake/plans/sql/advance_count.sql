-- Number of advances.
SELECT CAST(COUNT(*) AS BIGINT) AS total FROM consignacion
