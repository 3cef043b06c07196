WITH tok AS (SELECT line_id, file_name, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), '[ \t\n\x0B\f\r.,;!?:"-]+'), lambda x: x <> '')) AS word FROM text_lines),
  c AS (SELECT file_name, word, count(*) AS n FROM tok GROUP BY ALL),
  t AS (SELECT *, n / sum(n) OVER (PARTITION BY file_name) AS tf, count(*) OVER (PARTITION BY word) AS df FROM c),
  s AS (SELECT file_name, word, tf * ln((SELECT count(DISTINCT file_name) FROM c) / df) AS tfidf FROM t),
  r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY tfidf DESC, word) AS rank FROM s)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, tfidf FROM r WHERE rank <= 5
