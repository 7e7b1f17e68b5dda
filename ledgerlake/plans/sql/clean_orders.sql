-- The primary worksheets cleaned into the typed 30-column cost table.
WITH r AS (
    SELECT file, sheet, row_no, cells,
           CAST(len(list_filter(cells, lambda c: contains(upper(c), 'ORDEN'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'VR. CONTRATADO'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'DESCRIPCION'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'OP'))) > 0 AS INTEGER) AS hits
    FROM cost_sheet_rows
), h AS (
    SELECT r.file, r.sheet, MIN(row_no) FILTER (WHERE row_no <= 20 AND hits >= 2 AND row_no > filled_no) AS hit_no, ANY_VALUE(filled_no) AS first_no
    FROM r JOIN (
        SELECT file, sheet, MIN(row_no) AS filled_no FROM cost_sheet_rows
        WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0 GROUP BY file, sheet
    ) f ON f.file = r.file AND f.sheet = r.sheet
    GROUP BY r.file, r.sheet
), hdr AS (
    SELECT h.file, h.sheet, COALESCE(h.hit_no, h.first_no) AS header_row,
           list_transform(x.cells, lambda c: regexp_replace(regexp_replace(lower(trim(CASE WHEN trim(c) IS NULL OR trim(c) IN ('', 'None', 'nan', 'null') THEN 'col' ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(trim(c), '[^A-Za-z0-9]', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'col') END)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS cleaned
    FROM h JOIN cost_sheet_rows x ON x.file = h.file AND x.sheet = h.sheet
     AND x.row_no = CASE WHEN h.sheet = 'MOVIMIENTO_ORDENES' THEN COALESCE(h.hit_no, h.first_no) ELSE 3 END
), dd AS (
    SELECT file, sheet, header_row, (str_split(list_reduce(cleaned, lambda acc, x: acc || chr(1) || CASE WHEN list_contains(str_split(acc, chr(1)), x) THEN x || '_' || CAST(list_filter(range(1, len(cleaned) + 2), lambda k: NOT list_contains(str_split(acc, chr(1)), x || '_' || CAST(k AS VARCHAR)))[1] AS VARCHAR) ELSE x END, ''), chr(1)))[2:] AS names FROM hdr
), clean AS (
    SELECT CASE WHEN list_position(names, 'op') > 0 THEN cells[list_position(names, 'op')] END AS op,
           CASE WHEN list_position(names, 'orden') > 0 THEN cells[list_position(names, 'orden')] END AS orden,
           CASE WHEN list_position(names, 'orden_vieja_nueva') > 0 THEN cells[list_position(names, 'orden_vieja_nueva')] END AS orden_vieja_nueva,
           CASE WHEN list_position(names, 'clasificacion_de_la_orden') > 0 THEN cells[list_position(names, 'clasificacion_de_la_orden')] END AS clasificacion_de_la_orden,
           CASE WHEN list_position(names, 'cc') > 0 THEN cells[list_position(names, 'cc')] END AS cc,
           CASE WHEN list_position(names, 'scc') > 0 THEN cells[list_position(names, 'scc')] END AS scc,
           CASE WHEN list_position(names, 'b') > 0 THEN cells[list_position(names, 'b')] END AS b,
           CASE WHEN list_position(names, 'especialidad') > 0 THEN cells[list_position(names, 'especialidad')] END AS especialidad,
           CASE WHEN list_position(names, 'cod_uen') > 0 THEN cells[list_position(names, 'cod_uen')] END AS cod_uen,
           CASE WHEN list_position(names, 'uen') > 0 THEN cells[list_position(names, 'uen')] END AS uen,
           CASE WHEN list_position(names, 'sub_indice') > 0 THEN cells[list_position(names, 'sub_indice')] END AS sub_indice,
           CASE WHEN list_position(names, 'estado') > 0 THEN cells[list_position(names, 'estado')] END AS estado,
           CASE WHEN list_position(names, 'apertura_siigo') > 0 THEN cells[list_position(names, 'apertura_siigo')] END AS apertura_siigo,
           CASE WHEN list_position(names, 'cierre_siigo') > 0 THEN cells[list_position(names, 'cierre_siigo')] END AS cierre_siigo,
           CASE WHEN list_position(names, 'descripcion_producto_terminado') > 0 THEN cells[list_position(names, 'descripcion_producto_terminado')] END AS descripcion_producto_terminado,
           CASE WHEN list_position(names, 'codigo_pp') > 0 THEN cells[list_position(names, 'codigo_pp')] END AS codigo_pp,
           CASE WHEN list_position(names, 'codigo_pt') > 0 THEN cells[list_position(names, 'codigo_pt')] END AS codigo_pt,
           CASE WHEN list_position(names, 'categoria_sub_indice') > 0 THEN cells[list_position(names, 'categoria_sub_indice')] END AS categoria_sub_indice,
           CASE WHEN list_position(names, 'cliente') > 0 THEN cells[list_position(names, 'cliente')] END AS cliente,
           CASE WHEN list_position(names, 'ubicaci_n') > 0 THEN cells[list_position(names, 'ubicaci_n')] END AS ubicaci_n,
           CASE WHEN list_position(names, 'estado_base_contrato') > 0 THEN cells[list_position(names, 'estado_base_contrato')] END AS estado_base_contrato,
           CASE WHEN list_position(names, 'apertura_base_contratos') > 0 THEN cells[list_position(names, 'apertura_base_contratos')] END AS apertura_base_contratos,
           CASE WHEN list_position(names, 'cierre_base_contratos') > 0 THEN cells[list_position(names, 'cierre_base_contratos')] END AS cierre_base_contratos,
           CASE WHEN list_position(names, 'ingeniero') > 0 THEN cells[list_position(names, 'ingeniero')] END AS ingeniero,
           CASE WHEN list_position(names, 'ot_planta') > 0 THEN cells[list_position(names, 'ot_planta')] END AS ot_planta,
           CASE WHEN list_position(names, 'nit') > 0 THEN cells[list_position(names, 'nit')] END AS nit,
           CASE WHEN list_position(names, 'uen_fact') > 0 THEN cells[list_position(names, 'uen_fact')] END AS uen_fact,
           CASE WHEN regexp_matches(regexp_replace(regexp_replace(CASE WHEN list_position(names, 'vr_contratado') > 0 THEN cells[list_position(names, 'vr_contratado')] END, '[$. ]', '', 'g'), '^([^,]*),', '\1.'), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(CASE WHEN list_position(names, 'vr_contratado') > 0 THEN cells[list_position(names, 'vr_contratado')] END, '[$. ]', '', 'g'), '^([^,]*),', '\1.') AS DOUBLE) END AS vr_contratado,
           CASE WHEN list_position(names, 'descripcion') > 0 THEN cells[list_position(names, 'descripcion')] END AS descripcion,
           CASE WHEN regexp_matches(regexp_replace(regexp_replace(CASE WHEN list_position(names, 'cajas_menores') > 0 THEN cells[list_position(names, 'cajas_menores')] END, '[$. ]', '', 'g'), '^([^,]*),', '\1.'), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(CASE WHEN list_position(names, 'cajas_menores') > 0 THEN cells[list_position(names, 'cajas_menores')] END, '[$. ]', '', 'g'), '^([^,]*),', '\1.') AS DOUBLE) END AS cajas_menores
    FROM cost_sheet_rows d JOIN dd ON d.file = dd.file AND d.sheet = dd.sheet
    WHERE d.sheet = 'MOVIMIENTO_ORDENES' AND d.row_no > dd.header_row
      AND len(list_filter(d.cells, lambda c: c IS NOT NULL AND c <> '')) > 0
)
SELECT * FROM clean
