WITH $files,
layouts AS (
    SELECT processing_date, lag(processing_date) OVER by_day AS previous_date,
        names, lag(names, 1, names) OVER by_day AS earlier
    FROM (
        SELECT *, list_filter(header, lambda name, place: name <> '' AND list_position(header, name) = place) AS names
        FROM daily_files WHERE status <> 'empty')
    WINDOW by_day AS (ORDER BY processing_date)
)
SELECT processing_date, previous_date,
    list_sort(list_filter(names, lambda name: NOT list_contains(earlier, name))) AS added,
    list_sort(list_filter(earlier, lambda name: NOT list_contains(names, name))) AS removed,
    list_filter(names, lambda name: list_contains(earlier, name))
        <> list_filter(earlier, lambda name: list_contains(names, name)) AS reordered
FROM layouts
