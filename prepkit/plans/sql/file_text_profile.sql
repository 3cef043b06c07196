WITH w AS (SELECT file_name, line_no, list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), '[ \t\n\x0B\f\r.,;!?:"-]+'), lambda x: x <> '') AS ws FROM text_lines),
  a AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(ws) = 0) AS blank_lines,
          CAST(sum(len(ws)) AS BIGINT) AS words, CAST(max(line_no) AS INTEGER) AS max_line_no FROM w GROUP BY file_name),
  d AS (SELECT file_name, count(DISTINCT word) AS distinct_words FROM (SELECT file_name, unnest(ws) AS word FROM w) GROUP BY file_name)
SELECT a.file_name, lines, blank_lines, words, coalesce(distinct_words, 0) AS distinct_words, max_line_no
FROM a LEFT JOIN d USING (file_name)
