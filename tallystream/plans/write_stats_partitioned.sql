-- The stored rows of the example target prefix, unchanged.
SELECT * FROM user_stats
WHERE project = 'actv-demo-41207' AND namespace = 'example' AND kind = 'ExampleUserStats'
