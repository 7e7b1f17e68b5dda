-- Verdict and reason of the read-only check for every logged statement.
WITH c AS (
    SELECT id, UPPER(regexp_replace(
               regexp_replace(regexp_replace(regexp_replace(
                   regexp_replace(COALESCE(sql, ''), '^\s+|\s+$', '', 'g'),
                   '^(?i)```sql\s*', ''), '^```\s*', ''), '```\s*$', ''),
               '^\s+|\s+$', '', 'g')) AS u
    FROM query_log
)
SELECT id,
       CASE WHEN NOT starts_with(u, 'SELECT') THEN FALSE
            WHEN u LIKE '%DROP%' OR u LIKE '%DELETE%' OR u LIKE '%UPDATE%' OR u LIKE '%INSERT%'
              OR u LIKE '%ALTER%' OR u LIKE '%CREATE%' OR u LIKE '%TRUNCATE%' OR u LIKE '%EXEC%'
              OR u LIKE '%CALL%' OR u LIKE '%GRANT%' OR u LIKE '%REVOKE%' THEN FALSE
            WHEN contains(u, 'INFORMATION_SCHEMA') OR contains(u, 'PG_') THEN FALSE
            ELSE TRUE END AS verdict,
       CASE WHEN NOT starts_with(u, 'SELECT') THEN 'Solo se permiten consultas SELECT'
            WHEN contains(u, 'DROP') THEN 'Comando peligroso detectado: DROP'
            WHEN contains(u, 'DELETE') THEN 'Comando peligroso detectado: DELETE'
            WHEN contains(u, 'UPDATE') THEN 'Comando peligroso detectado: UPDATE'
            WHEN contains(u, 'INSERT') THEN 'Comando peligroso detectado: INSERT'
            WHEN contains(u, 'ALTER') THEN 'Comando peligroso detectado: ALTER'
            WHEN contains(u, 'CREATE') THEN 'Comando peligroso detectado: CREATE'
            WHEN contains(u, 'TRUNCATE') THEN 'Comando peligroso detectado: TRUNCATE'
            WHEN contains(u, 'EXEC') THEN 'Comando peligroso detectado: EXEC'
            WHEN contains(u, 'EXECUTE') THEN 'Comando peligroso detectado: EXECUTE'
            WHEN contains(u, 'CALL') THEN 'Comando peligroso detectado: CALL'
            WHEN contains(u, 'GRANT') THEN 'Comando peligroso detectado: GRANT'
            WHEN contains(u, 'REVOKE') THEN 'Comando peligroso detectado: REVOKE'
            WHEN contains(u, 'INFORMATION_SCHEMA') OR contains(u, 'PG_') THEN 'No se permite acceso a esquemas del sistema'
            ELSE 'OK' END AS reason
FROM c
