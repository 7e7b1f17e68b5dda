-- Advances and reports in this month and the two before.
WITH months AS (
    SELECT CAST(m AS DATE) AS mes_inicio FROM range(date_trunc('month', current_date) - INTERVAL 2 MONTH, date_trunc('month', current_date) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m)
)
SELECT mes_inicio,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM consignacion WHERE date_trunc('month', fechaaplicacion) = mes_inicio) AS consignaciones,
       (SELECT CAST(COALESCE(SUM(valor), 0) AS DECIMAL(38,2)) FROM consignacion WHERE date_trunc('month', fechaaplicacion) = mes_inicio) AS valor_consignaciones,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM legalizacion WHERE date_trunc('month', fechaaplicacion) = mes_inicio) AS legalizaciones,
       (SELECT CAST(COALESCE(SUM(valortotal), 0) AS DECIMAL(38,2)) FROM legalizacion WHERE date_trunc('month', fechaaplicacion) = mes_inicio) AS valor_legalizaciones
FROM months
