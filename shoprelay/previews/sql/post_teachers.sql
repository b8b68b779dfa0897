SELECT object_id, min(term_id) AS teacher_id FROM term_links WHERE is_teacher GROUP BY object_id
