-- The five categories with the highest spend.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, categoria COLLATE "C" NULLS LAST) AS INTEGER) AS posicion,
       categoria, total
FROM (
    SELECT categoria, CAST(SUM(COALESCE(valorconfactura, 0) + COALESCE(valorsinfactura, 0)) AS DECIMAL(38,2)) AS total
    FROM linealegalizacion GROUP BY categoria
)
QUALIFY posicion <= 5
