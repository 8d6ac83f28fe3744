-- uses: decoded_messages
SELECT key, value FROM decoded_messages
