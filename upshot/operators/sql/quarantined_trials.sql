WITH @CURRENT@
SELECT unit_id, test_id, loaded_at, source_file, reason
FROM current_rec
WHERE reason IS NOT NULL
