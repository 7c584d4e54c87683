-- Stats table folded with the latest change per key (emitted, then batch id, then total).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY project, namespace, kind, user_id ORDER BY emitted DESC, batch_id DESC, num_actions DESC
    ) AS rn
    FROM stat_changes
), latest AS (
    SELECT project, namespace, kind, user_id, num_actions, emitted FROM ranked WHERE rn = 1
)
SELECT project, namespace, kind, user_id,
       CASE WHEN l.emitted IS NOT NULL THEN l.num_actions ELSE s.num_actions END AS num_actions,
       CASE WHEN l.emitted IS NOT NULL THEN l.emitted ELSE s.updated END AS updated,
       s.note, s.tier
FROM user_stats s FULL JOIN latest l USING (project, namespace, kind, user_id)
