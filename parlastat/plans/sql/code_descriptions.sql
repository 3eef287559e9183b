-- Flow code descriptions from catalogue topics, latest snapshot first.
SELECT code, description, snapshot FROM (
  SELECT regexp_extract(trim(topic), '\b[A-Z]{2,4}[0-9]{2}CUX[0-9]{2}\b') AS code,
         regexp_replace(regexp_replace(trim(topic), '^.*?\b[A-Z]{2,4}[0-9]{2}CUX[0-9]{2}\b\s*[-:.]*\s*', ''),
                        '[\s.,;:]+$', '') AS description,
         snapshot, row_no FROM rule_catalog)
WHERE code <> '' AND description <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY snapshot DESC, row_no) = 1
