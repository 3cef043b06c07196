WITH tok AS (SELECT line_id, file_name, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), '[ \t\n\x0B\f\r.,;!?:"-]+'), lambda x: x <> '')) AS word FROM text_lines),
  c AS (SELECT file_name, word, count(*) AS "count" FROM tok WHERE word NOT IN ('a', 'an', 'the', 'in') GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY "count" DESC, word) AS rank FROM c)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, "count" FROM r WHERE rank <= 3
