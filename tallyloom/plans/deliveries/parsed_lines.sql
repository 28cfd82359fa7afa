-- Every line with its unquoted fields, which are null if it is empty or badly quoted.
SELECT * EXCLUDE (body),
       CASE WHEN body != ',' AND regexp_full_match(body, '(("([^"]|"")*"|[^",][^,]*)?,)*') THEN [
           if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
           FOR f IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
       ] END AS fields
FROM (
    SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS body
    FROM export_lines
)
