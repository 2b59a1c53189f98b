-- uses: deliveries
SELECT record_id, sender AS tag_value FROM deliveries
