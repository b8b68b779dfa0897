-- The examples of learn_membership_renewal, with their strongest single feature.
SELECT membership_id, plan_id AS strongest,
    EXISTS (
        SELECT * FROM membership_posts later
        WHERE later.user_id = m.user_id
            AND later.starts_at > m.starts_at AND later.starts_at <= m.starts_at + INTERVAL 400 DAY
    ) AS renewed,
    if(starts_at < '2024-01-01', 'learn', 'score') AS purpose
FROM membership_posts m
WHERE user_id != 0 AND starts_at < '2024-11-01'
