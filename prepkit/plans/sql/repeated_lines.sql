SELECT value, count(DISTINCT file_name) AS files, count(*) AS occurrences FROM text_lines
WHERE NOT regexp_matches(value, '^[ \t]*$') GROUP BY value HAVING count(DISTINCT file_name) >= 2
