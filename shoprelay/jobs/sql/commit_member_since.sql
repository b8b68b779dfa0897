WITH stored AS (SELECT * FROM crm_records WHERE object_name = 'member')
SELECT coalesce(p.member_id, s.external_id) AS member_id,
    if(p.member_id IS NULL, s.member_since, p.member_since) AS member_since,
    s.status AS member_status,
    p.member_id IS NOT NULL AS patched
FROM member_since_patches p FULL JOIN stored s ON s.external_id = p.member_id
