-- Message ids stored more than once, with distinct ack ids and the highest attempt.
SELECT message_id,
       count(*) AS deliveries,
       count(DISTINCT ack_id) AS acks,
       max(delivery_attempt) AS max_attempt
FROM messages
GROUP BY message_id
HAVING count(*) > 1
