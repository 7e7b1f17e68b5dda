-- Active ACME contracts with the renewal letter due 35 days before expiry.
SELECT numerocontrato, establecimiento, fechavencimiento,
       CAST(fechavencimiento - INTERVAL 35 DAY AS DATE) AS fecha_carta
FROM contrato
WHERE estado = 'Activo' AND UPPER(TRIM(COALESCE(empresa, ''))) = 'ACME'
