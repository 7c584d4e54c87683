-- Stats table after applying the newest micro-batch of the change log at 2026-04-01T00:00:00Z.
WITH newest AS (
    SELECT query_id, batch_id FROM stat_changes ORDER BY emitted DESC, batch_id DESC, query_id DESC LIMIT 1
), ranked AS (
    SELECT c.*, row_number() OVER (
        PARTITION BY project, namespace, kind, user_id ORDER BY emitted DESC, num_actions DESC
    ) AS rn
    FROM stat_changes c JOIN newest USING (query_id, batch_id)
), latest AS (
    SELECT project, namespace, kind, user_id, num_actions FROM ranked WHERE rn = 1
)
SELECT project, namespace, kind, user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.num_actions ELSE s.num_actions END AS num_actions,
       CASE WHEN l.user_id IS NOT NULL THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE s.updated END AS updated,
       s.note, s.tier
FROM user_stats s FULL JOIN latest l USING (project, namespace, kind, user_id)
