-- Trimmed intent name to topic and path, latest snapshot first.
SELECT trim(name) AS name_key, topic, topic_path FROM rule_catalog
WHERE trim(name) IS NOT NULL AND trim(name) <> ''
QUALIFY row_number() OVER (PARTITION BY trim(name) ORDER BY snapshot DESC, row_no) = 1
