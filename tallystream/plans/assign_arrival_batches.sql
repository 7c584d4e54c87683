-- Daily tumbling arrival batch of every envelope, in epoch ms.
SELECT message_id, ack_id,
       epoch_us(publish_time) // 1000 - (epoch_us(publish_time) // 1000) % 86400000 AS batch_ms
FROM messages
