WITH malo AS (
    SELECT 'transaccionviaticos' AS tabla, unnest(['DOCUMENTO', 'TIPO', 'FECHA', 'VALOR']) AS regla, unnest([
        numerodocumento IS NULL OR numerodocumento NOT IN (
            SELECT codigoconsignacion FROM consignacion WHERE codigoconsignacion IS NOT NULL
            UNION ALL SELECT codigolegalizacion FROM legalizacion WHERE codigolegalizacion IS NOT NULL),
        tipodocumento IS NULL OR tipodocumento NOT IN ('CONSIGNACION', 'LEGALIZACION'),
        fechaaplicacion IS NULL OR fechaaplicacion < DATE '1900-01-01',
        valor IS NULL]) AS malo
    FROM transaccionviaticos
    UNION ALL
    SELECT 'linealegalizacion', unnest(['INFORME', 'OT', 'VALOR']), unnest([
        legalizacion IS NULL OR legalizacion NOT IN (SELECT codigo FROM legalizacion),
        trim(coalesce(ot, ''), ' ') <> '' AND ot NOT IN (SELECT numero FROM otviaticos),
        valorconfactura IS NULL AND valorsinfactura IS NULL])
    FROM linealegalizacion
    UNION ALL
    SELECT 'contrato', 'EMPLEADO', trim(coalesce(establecimiento, ''), ' ') = ''
        OR trim(establecimiento, ' ') NOT IN (SELECT trim(nrocedula, ' ') FROM establecimiento WHERE nrocedula IS NOT NULL)
    FROM contrato
    UNION ALL
    SELECT 'beneficio', 'CONTRATO', trim(coalesce(contrato, ''), ' ') = ''
        OR trim(contrato, ' ') NOT IN (SELECT trim(numerocontrato, ' ') FROM contrato)
    FROM beneficio
)
SELECT tabla, regla, count(*) AS filas, count(*) FILTER (malo) AS malas FROM malo GROUP BY ALL
