WITH t AS (
  SELECT file_name, line_number,
    CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
         ELSE regexp_replace(line, '\r$', '') END AS text
  FROM landing_lines
), f AS (
  SELECT *, string_split(text, ',') AS parts FROM t
), v AS (
  SELECT file_name, line_number, text, len(parts) AS nf,
    NULLIF(trim(parts[1], ' '), '') AS f1, NULLIF(trim(parts[2], ' '), '') AS f2,
    NULLIF(trim(parts[3], ' '), '') AS f3, NULLIF(trim(parts[4], ' '), '') AS f4,
    NULLIF(trim(parts[5], ' '), '') AS f5, NULLIF(trim(parts[6], ' '), '') AS f6,
    NULLIF(trim(parts[7], ' '), '') AS f7, NULLIF(trim(parts[8], ' '), '') AS f8
  FROM f
), c AS (
  SELECT *,
    line_number = 1 AS is_header,
    text = 'transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount' AS header_ok,
    line_number > 1 AND text <> '' AS is_data,
    nf = 8
    AND (f1 IS NULL OR (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL))
    AND (f2 IS NULL OR (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL))
    AND (f3 IS NULL OR (regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL))
    AND (f4 IS NULL OR (regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL))
    AND (f5 IS NULL OR (regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f5 AS DATE) IS NOT NULL))
    AND (f6 IS NULL OR (regexp_full_match(f6, '[+-]?[0-9]+') AND TRY_CAST(f6 AS INTEGER) IS NOT NULL))
    AND (f7 IS NULL OR (regexp_full_match(f7, '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f7 AS DECIMAL(12,2)) IS NOT NULL))
    AND (f8 IS NULL OR (regexp_full_match(f8, '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f8 AS DECIMAL(12,2)) IS NOT NULL))
    AS ok
  FROM v
), r AS (
  SELECT file_name, COUNT(*) AS n_lines,
    COALESCE(BOOL_OR(is_header AND NOT header_ok), TRUE) AS bad_header,
    COUNT(*) FILTER (WHERE is_data AND NOT ok) AS n_bad_lines,
    CAST(MIN(CASE WHEN (is_header AND NOT header_ok) OR (is_data AND NOT ok) THEN line_number END) AS INTEGER) AS first_bad_line
  FROM c GROUP BY file_name
)
SELECT c.file_name, c.line_number, CAST(f1 AS BIGINT) AS transaction_id, CAST(f2 AS BIGINT) AS customer_id,
  CAST(f3 AS BIGINT) AS product_id, CAST(f4 AS BIGINT) AS store_id, CAST(f5 AS DATE) AS date,
  CAST(f6 AS INTEGER) AS quantity, CAST(f7 AS DECIMAL(12,2)) AS unit_price, CAST(f8 AS DECIMAL(12,2)) AS total_amount
FROM c JOIN r ON c.file_name = r.file_name
WHERE c.is_data AND NOT r.bad_header AND r.n_bad_lines = 0
