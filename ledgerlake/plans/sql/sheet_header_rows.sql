-- Header row of each worksheet: first of its first 20 rows where two keywords occur.
WITH r AS (
    SELECT file, sheet, row_no,
           CAST(len(list_filter(cells, lambda c: contains(upper(c), 'ORDEN'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'VR. CONTRATADO'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'DESCRIPCION'))) > 0 AS INTEGER)
         + CAST(len(list_filter(cells, lambda c: contains(upper(c), 'OP'))) > 0 AS INTEGER) AS hits
    FROM cost_sheet_rows
)
SELECT file, sheet,
       COALESCE(MIN(row_no) FILTER (WHERE row_no <= 20 AND hits >= 2), MIN(row_no)) AS header_row,
       MIN(row_no) FILTER (WHERE row_no <= 20 AND hits >= 2) IS NOT NULL AS found
FROM r
GROUP BY file, sheet
