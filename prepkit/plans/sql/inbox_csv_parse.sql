WITH f AS (SELECT delivery_id, string_split(regexp_replace(decode(content), '^\x{FEFF}', ''), chr(10)) AS lines
          FROM inbox_files WHERE file_name LIKE '%.csv'),
  h AS (SELECT delivery_id, lines,
          list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS hdr FROM f),
  l AS (SELECT delivery_id, hdr, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM h),
  p AS (SELECT delivery_id, line_no, hdr,
          list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS fl
        FROM l WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''),
  good AS (SELECT delivery_id, CAST(line_no AS INTEGER) AS line_no,
          CASE WHEN hdr = ['purchase_amount', 'user_id'] THEN fl[2] ELSE fl[1] END AS user_id,
          CASE WHEN hdr = ['purchase_amount', 'user_id'] THEN fl[1] ELSE fl[2] END AS amt
        FROM p WHERE len(fl) = 2 AND (hdr = ['user_id', 'purchase_amount'] OR hdr = ['purchase_amount', 'user_id'])),
  parsed AS (SELECT delivery_id, line_no, user_id, try_cast(amt AS BIGINT) AS purchase_amount FROM good
        WHERE regexp_matches(amt, '^-?[0-9]+$') AND try_cast(amt AS BIGINT) IS NOT NULL) SELECT * FROM parsed
