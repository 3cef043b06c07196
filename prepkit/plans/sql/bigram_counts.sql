WITH w AS (SELECT list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), '[ \t\n\x0B\f\r.,;!?:"-]+'), lambda x: x <> '') AS ws FROM text_lines),
  b AS (SELECT unnest(list_zip(ws[1:len(ws) - 1], ws[2:])) AS p FROM w WHERE len(ws) >= 2)
SELECT p[1] AS first, p[2] AS second, count(*) AS "count" FROM b GROUP BY ALL
