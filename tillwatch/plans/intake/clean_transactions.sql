-- uses: stream_dedup_upsert
SELECT * EXCLUDE (message_id) FROM stream_dedup_upsert
