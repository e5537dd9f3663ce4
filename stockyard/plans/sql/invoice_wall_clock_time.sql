-- Feed records' invoice times as the wall clock written before the offset.
WITH docs AS (
  SELECT doc_id, layout, body,
         CASE WHEN layout <> 'lines' AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM retail_json_docs
), lines AS (
  SELECT doc_id, list_filter(string_split(body, chr(10)), lambda l: trim(l) <> '') AS ls
  FROM docs WHERE layout = 'lines'
), items AS (
  -- records: an array of objects
  SELECT d.doc_id, CAST(u.i - 1 AS BIGINT) AS record, u.e AS obj
  FROM docs d,
       LATERAL (SELECT unnest(CAST(json_extract(d.j, '$[*]') AS JSON[])) AS e,
                       generate_subscripts(CAST(json_extract(d.j, '$[*]') AS JSON[]), 1) AS i) u
  WHERE d.layout = 'records' AND json_type(d.j) = 'ARRAY'
    AND list_bool_and(list_transform(CAST(json_extract(d.j, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
  UNION ALL
  -- lines: every non-empty line an object
  SELECT l.doc_id, CAST(u.i - 1 AS BIGINT), CASE WHEN json_valid(u.e) THEN CAST(u.e AS JSON) END
  FROM lines l,
       LATERAL (SELECT unnest(l.ls) AS e, generate_subscripts(l.ls, 1) AS i) u
  WHERE list_bool_and(list_transform(l.ls, lambda x: CASE WHEN json_valid(x) THEN json_type(CAST(x AS JSON)) = 'OBJECT' ELSE false END))
  UNION ALL
  -- index: {row: {field: value}}
  SELECT d.doc_id, TRY_CAST(k AS BIGINT), json_extract(d.j, '$."' || k || '"')
  FROM docs d, LATERAL (SELECT unnest(json_keys(d.j)) AS k) u
  WHERE d.layout = 'index' AND json_type(d.j) = 'OBJECT'
    AND list_bool_and(list_transform(json_keys(d.j), lambda x: json_type(json_extract(d.j, '$."' || x || '"')) = 'OBJECT'))
), columns_docs AS (
  SELECT d.doc_id, d.j FROM docs d
  WHERE d.layout = 'columns' AND json_type(d.j) = 'OBJECT'
    AND list_bool_and(list_transform(json_keys(d.j), lambda x: json_type(json_extract(d.j, '$."' || x || '"')) = 'OBJECT'))
), column_labels AS (
  SELECT DISTINCT c.doc_id, c.j, lab
  FROM columns_docs c,
       LATERAL (SELECT unnest(json_keys(c.j)) AS f) fs,
       LATERAL (SELECT unnest(json_keys(json_extract(c.j, '$."' || fs.f || '"'))) AS lab) ls
), split_docs AS (
  SELECT d.doc_id, json_extract(d.j, '$.columns') AS cols, CAST(json_extract(d.j, '$.index') AS JSON[]) AS idx,
         CAST(json_extract(d.j, '$.data') AS JSON[]) AS data
  FROM docs d
  WHERE d.layout = 'split' AND json_type(d.j) = 'OBJECT'
    AND json_extract(d.j, '$.columns') IS NOT NULL AND json_type(json_extract(d.j, '$.columns')) = 'ARRAY'
    AND json_extract(d.j, '$.index') IS NOT NULL AND json_type(json_extract(d.j, '$.index')) = 'ARRAY'
    AND json_extract(d.j, '$.data') IS NOT NULL AND json_type(json_extract(d.j, '$.data')) = 'ARRAY'
), split_rows AS (
  SELECT s.doc_id, TRY_CAST(json_extract_string(s.idx[u.i], '$') AS BIGINT) AS record, s.cols,
         CAST(u.row AS JSON[]) AS row
  FROM split_docs s, LATERAL (SELECT unnest(s.data) AS row, generate_subscripts(s.data, 1) AS i) u
), fielded AS (
  SELECT doc_id, record,
         json_extract(obj, '$."InvoiceNo"') AS InvoiceNo, json_extract(obj, '$."StockCode"') AS StockCode,
         json_extract(obj, '$."Description"') AS Description, json_extract(obj, '$."Quantity"') AS Quantity,
         json_extract(obj, '$."InvoiceDate"') AS InvoiceDate, json_extract(obj, '$."UnitPrice"') AS UnitPrice,
         json_extract(obj, '$."CustomerID"') AS CustomerID, json_extract(obj, '$."Country"') AS Country
  FROM items
  UNION ALL
  SELECT doc_id, TRY_CAST(lab AS BIGINT),
         json_extract(j, '$."InvoiceNo"."' || lab || '"'), json_extract(j, '$."StockCode"."' || lab || '"'),
         json_extract(j, '$."Description"."' || lab || '"'), json_extract(j, '$."Quantity"."' || lab || '"'),
         json_extract(j, '$."InvoiceDate"."' || lab || '"'), json_extract(j, '$."UnitPrice"."' || lab || '"'),
         json_extract(j, '$."CustomerID"."' || lab || '"'), json_extract(j, '$."Country"."' || lab || '"')
  FROM column_labels
  UNION ALL
  SELECT doc_id, record,
         row[list_position(CAST(cols AS VARCHAR[]), 'InvoiceNo')], row[list_position(CAST(cols AS VARCHAR[]), 'StockCode')],
         row[list_position(CAST(cols AS VARCHAR[]), 'Description')], row[list_position(CAST(cols AS VARCHAR[]), 'Quantity')],
         row[list_position(CAST(cols AS VARCHAR[]), 'InvoiceDate')], row[list_position(CAST(cols AS VARCHAR[]), 'UnitPrice')],
         row[list_position(CAST(cols AS VARCHAR[]), 'CustomerID')], row[list_position(CAST(cols AS VARCHAR[]), 'Country')]
  FROM split_rows
), records AS (
SELECT doc_id, record,
       json_extract_string(InvoiceNo, '$') AS InvoiceNo,
       json_extract_string(StockCode, '$') AS StockCode,
       json_extract_string(Description, '$') AS Description,
       TRY_CAST(json_extract_string(Quantity, '$') AS BIGINT) AS Quantity,
       json_extract_string(InvoiceDate, '$') AS InvoiceDate,
       TRY_CAST(json_extract_string(UnitPrice, '$') AS DOUBLE) AS UnitPrice,
       TRY_CAST(json_extract_string(CustomerID, '$') AS DOUBLE) AS CustomerID,
       json_extract_string(Country, '$') AS Country
FROM fielded
)
SELECT doc_id, record, InvoiceDate AS invoice_date,
       CAST(regexp_replace(InvoiceDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS local_time
FROM records WHERE InvoiceDate IS NOT NULL
