SELECT object_id, string_agg(name, ';' ORDER BY term_id) AS tags
FROM term_links WHERE is_tag GROUP BY object_id
