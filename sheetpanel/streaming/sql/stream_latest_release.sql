SELECT b.publisher_id, b.year, dataset, row_no, col_no, b.source_id, label, reg_id, gender, week, deaths
FROM {{extract_blocks}} b JOIN releases r ON r.source_id = b.source_id
QUALIFY rank() OVER (PARTITION BY b.publisher_id, b.year, dataset ORDER BY published_at DESC, b.source_id DESC) = 1
