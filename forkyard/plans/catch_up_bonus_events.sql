SELECT CAST(run_no AS INTEGER) AS run_no, rows_loaded, cursor_after FROM (
    SELECT (k - 1) // 15000 + 1 AS run_no, count(*) AS rows_loaded, max(id) AS cursor_after
    FROM (SELECT id, row_number() OVER (ORDER BY id) AS k FROM bonus_events) GROUP BY 1
    UNION ALL
    SELECT (SELECT (count(*) + 14999) // 15000 + 1 FROM bonus_events), 0,
           coalesce((SELECT max(id) FROM bonus_events), -1)
)
