SELECT publisher_id, issue_date, count(*) AS messages, count(*) FILTER (micros > 86400000000) AS late_messages,
    CAST(floor(max(micros) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (
    SELECT DISTINCT count_id, publisher_id, CAST(issued_at AS DATE) AS issue_date,
        epoch_us(received_at) - epoch_us(issued_at) AS micros
    FROM region_counts
)
GROUP BY ALL
