WITH tok AS (SELECT line_id, file_name, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), '[ \t\n\x0B\f\r.,;!?:"-]+'), lambda x: x <> '')) AS word FROM text_lines) SELECT word, count(DISTINCT file_name) AS files FROM tok GROUP BY word
