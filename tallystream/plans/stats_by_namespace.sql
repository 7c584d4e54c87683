-- Entities, summed totals, null totals and last write per (project, namespace, kind).
SELECT project, namespace, kind,
       count(*) AS entities,
       coalesce(sum(num_actions), 0)::BIGINT AS total_actions,
       count(*) FILTER (WHERE num_actions IS NULL) AS null_totals,
       max(updated) AS last_updated
FROM user_stats
GROUP BY project, namespace, kind
