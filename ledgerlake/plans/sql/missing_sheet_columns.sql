-- Expected cost columns absent from each primary worksheet's header.
WITH r AS (
    SELECT file, sheet, row_no, cells,
           CAST(len(list_filter(cells, lambda c: contains(upper(c), 'ORDEN'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'VR. CONTRATADO'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'DESCRIPCION'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'OP'))) > 0 AS INTEGER) AS hits
    FROM cost_sheet_rows
), h AS (
    SELECT file, sheet, MIN(row_no) FILTER (WHERE row_no <= 20 AND hits >= 2) AS hit_no, MIN(row_no) AS first_no
    FROM r GROUP BY file, sheet
), hdr AS (
    SELECT h.file, h.sheet, COALESCE(h.hit_no, h.first_no) AS header_row,
           list_transform(x.cells, lambda c: regexp_replace(regexp_replace(lower(trim(CASE WHEN trim(c) IS NULL OR trim(c) IN ('', 'None', 'nan', 'null') THEN 'col' ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(trim(c), '[^A-Za-z0-9]', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'col') END)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS cleaned
    FROM h JOIN cost_sheet_rows x ON x.file = h.file AND x.sheet = h.sheet
     AND x.row_no = CASE WHEN h.sheet = 'MOVIMIENTO_ORDENES' THEN COALESCE(h.hit_no, h.first_no) ELSE 3 END
), dd AS (
    SELECT file, sheet, header_row, (str_split(list_reduce(cleaned, lambda acc, x: acc || chr(1) || CASE WHEN list_contains(str_split(acc, chr(1)), x) THEN x || '_' || CAST(list_filter(range(1, len(cleaned) + 2), lambda k: NOT list_contains(str_split(acc, chr(1)), x || '_' || CAST(k AS VARCHAR)))[1] AS VARCHAR) ELSE x END, ''), chr(1)))[2:] AS names FROM hdr
), e AS (
    SELECT h.file, h.sheet, unnest(['op', 'orden', 'orden_vieja_nueva', 'clasificacion_de_la_orden', 'cc', 'scc', 'b', 'especialidad', 'cod_uen', 'uen', 'sub_indice', 'estado', 'apertura_siigo', 'cierre_siigo', 'descripcion_producto_terminado', 'codigo_pp', 'codigo_pt', 'categoria_sub_indice', 'cliente', 'ubicaci_n', 'estado_base_contrato', 'apertura_base_contratos', 'cierre_base_contratos', 'ingeniero', 'ot_planta', 'nit', 'uen_fact', 'vr_contratado', 'descripcion', 'cajas_menores']) AS column_name
    FROM h WHERE h.sheet = 'MOVIMIENTO_ORDENES'
)
SELECT e.file, e.sheet, e.column_name FROM e LEFT JOIN dd ON dd.file = e.file AND dd.sheet = e.sheet
WHERE NOT list_contains(COALESCE(dd.names, []), e.column_name)
