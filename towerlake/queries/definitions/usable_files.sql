$files,
bronze AS (SELECT * FROM file_rows WHERE status = 'usable'),
$cleaning
