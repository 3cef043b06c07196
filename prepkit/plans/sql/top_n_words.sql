WITH t AS (SELECT unnest(string_split(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), ' ')) AS word FROM text_lines)
SELECT word, count(*) AS "count" FROM t WHERE word NOT IN ('a', 'an', 'the', 'in')
GROUP BY word ORDER BY "count" DESC, word LIMIT 20
