-- Pay-package amounts of each benefit read from numeric text.
SELECT TRIM(contrato) AS contrato,
       CAST(NULLIF(TRIM(salario), '') AS DECIMAL(18,2)) AS salario,
       CAST(NULLIF(TRIM(auxilioalimentacionmensual), '') AS DECIMAL(18,2)) AS auxilioalimentacionmensual,
       CAST(NULLIF(TRIM(auxiliovivienda), '') AS DECIMAL(18,2)) AS auxiliovivienda,
       CAST(NULLIF(TRIM(valormaximobono), '') AS DECIMAL(18,2)) AS valormaximobono,
       CAST(NULLIF(TRIM(capacidadendeudamiento), '') AS DECIMAL(18,2)) AS capacidadendeudamiento
FROM beneficio
