WITH candidates(kind, owner_id, candidate) AS (
    SELECT 'membership', post_author, id FROM posts
    WHERE post_status = 'wcm-active' AND post_author != 0
    UNION
    SELECT 'teacher', id, term_id FROM catalogue_posts JOIN term_links ON object_id = id
    WHERE is_teacher
    UNION
    SELECT facet, id, code
    FROM catalogue_posts
    JOIN term_relationships ON object_id = id
    JOIN facet_labels ON code = term_taxonomy_id AND site = 'production'
)
SELECT kind, owner_id, list(candidate ORDER BY candidate) AS candidate_ids, count(*) AS n_candidates
FROM candidates GROUP BY kind, owner_id HAVING count(*) > 1
