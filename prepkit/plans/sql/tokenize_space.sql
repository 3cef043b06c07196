SELECT line_id, unnest(string_split(lower(regexp_replace(regexp_replace(replace(value, 'İ', 'i' || chr(775)), 'Σ([''’.:]*\pL)', 'σ\1', 'g'), '(\pL)Σ', '\1ς', 'g')), ' ')) AS word FROM text_lines
