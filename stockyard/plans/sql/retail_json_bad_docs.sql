-- Feed documents whose body is not valid JSON of their layout.
WITH docs AS (
  SELECT doc_id, file_name, layout, body,
         CASE WHEN layout <> 'lines' AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM retail_json_docs
), valid AS (
  SELECT doc_id FROM docs
  WHERE layout = 'records' AND json_type(j) = 'ARRAY'
    AND list_bool_and(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
  UNION ALL
  SELECT doc_id FROM docs
  WHERE layout = 'lines'
    AND list_bool_and(list_transform(list_filter(string_split(body, chr(10)), lambda l: trim(l) <> ''),
                                     lambda x: CASE WHEN json_valid(x) THEN json_type(CAST(x AS JSON)) = 'OBJECT' ELSE false END))
  UNION ALL
  SELECT doc_id FROM docs
  WHERE layout IN ('columns', 'index') AND json_type(j) = 'OBJECT'
    AND list_bool_and(list_transform(json_keys(j), lambda x: json_type(json_extract(j, '$."' || x || '"')) = 'OBJECT'))
  UNION ALL
  SELECT doc_id FROM docs
  WHERE layout = 'split' AND json_type(j) = 'OBJECT'
    AND json_type(json_extract(j, '$.columns')) = 'ARRAY'
    AND json_type(json_extract(j, '$.index')) = 'ARRAY'
    AND json_type(json_extract(j, '$.data')) = 'ARRAY'
)
SELECT doc_id, file_name, layout FROM docs
WHERE doc_id NOT IN (SELECT doc_id FROM valid WHERE doc_id IS NOT NULL)
