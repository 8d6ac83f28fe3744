-- uses: accepted_messages
SELECT * EXCLUDE (received_at) FROM accepted_messages LEFT JOIN cardholders USING (customer_id)
