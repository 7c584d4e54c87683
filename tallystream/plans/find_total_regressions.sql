-- Changes whose total is below the key's previous distinct change.
WITH d AS (
    SELECT DISTINCT project, namespace, kind, user_id, query_id, batch_id, emitted, num_actions FROM stat_changes
), o AS (
    SELECT *, lag(num_actions) OVER (
        PARTITION BY project, namespace, kind, user_id ORDER BY emitted, batch_id, num_actions, query_id
    ) AS previous
    FROM d
)
SELECT project, namespace, kind, user_id, query_id, batch_id, emitted, previous, num_actions
FROM o
WHERE num_actions < previous
