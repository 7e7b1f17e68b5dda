-- After-sales worksheet rows mapped onto the 30 cost columns.
WITH r AS (
    SELECT cells,
           regexp_replace(regexp_replace(cells[16], '[$. ]', '', 'g'), '^([^,]*),', '\1.') AS p
    FROM cost_sheet_rows
    WHERE sheet = 'INFO_POSTVENTA' AND row_no > 3
      AND len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0
)
SELECT CAST(NULL AS VARCHAR) AS op,
       cells[3] AS orden,
       CAST(NULL AS VARCHAR) AS orden_vieja_nueva,
       cells[8] AS clasificacion_de_la_orden,
       cells[9] AS cc,
       cells[10] AS scc,
       CASE WHEN regexp_matches(cells[10], '^-?[0-9]+$') AND TRY_CAST(cells[10] AS BIGINT) = 20 THEN '31' WHEN regexp_matches(cells[10], '^-?[0-9]+$') AND TRY_CAST(cells[10] AS BIGINT) = 10 THEN '30' END AS b,
       CAST(NULL AS VARCHAR) AS especialidad,
       CAST(NULL AS VARCHAR) AS cod_uen,
       CASE WHEN regexp_matches(cells[3], '^-?[0-9]+$') AND TRY_CAST(cells[3] AS BIGINT) <= 17000 THEN 'ADN' END AS uen,
       cells[11] AS sub_indice,
       CAST(NULL AS VARCHAR) AS estado,
       cells[13] AS apertura_siigo,
       cells[14] AS cierre_siigo,
       CAST(NULL AS VARCHAR) AS descripcion_producto_terminado,
       CAST(NULL AS VARCHAR) AS codigo_pp,
       CAST(NULL AS VARCHAR) AS codigo_pt,
       CAST(NULL AS VARCHAR) AS categoria_sub_indice,
       cells[5] AS cliente,
       cells[6] AS ubicaci_n,
       CAST(NULL AS VARCHAR) AS estado_base_contrato,
       CAST(NULL AS VARCHAR) AS apertura_base_contratos,
       CAST(NULL AS VARCHAR) AS cierre_base_contratos,
       CAST(NULL AS VARCHAR) AS ingeniero,
       CAST(NULL AS VARCHAR) AS ot_planta,
       CAST(NULL AS VARCHAR) AS nit,
       CAST(NULL AS VARCHAR) AS uen_fact,
       CASE WHEN regexp_matches(p, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(p AS DOUBLE) END AS vr_contratado,
       CAST(NULL AS VARCHAR) AS descripcion,
       CAST(NULL AS DOUBLE) AS cajas_menores,
       'POSTVENTA' AS fuente
FROM r
