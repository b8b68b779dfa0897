SELECT t.term_id, t.name, count(DISTINCT object_id) AS n_posts
FROM teacher_list t LEFT JOIN term_links l ON l.term_id = t.term_id AND is_teacher
GROUP BY ALL
