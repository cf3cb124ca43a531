WITH RECURSIVE named AS (
    SELECT * FROM region_counts WHERE reg_nm IS NOT NULL
), uses AS (
    SELECT DISTINCT publisher_id, reg_nm, reg_id FROM named
), reachable AS (
    SELECT publisher_id, reg_nm, reg_nm AS other FROM uses
    UNION
    SELECT r.publisher_id, r.reg_nm, b.reg_nm
    FROM reachable r
    JOIN uses a ON a.publisher_id = r.publisher_id AND a.reg_nm = r.other
    JOIN uses b ON b.publisher_id = a.publisher_id AND b.reg_id = a.reg_id
), lineages AS (
    SELECT publisher_id, reg_nm, min(other) AS lineage_nm, count(*) AS lineage_size FROM reachable GROUP BY ALL
), newest AS (
    SELECT publisher_id, lineage_nm,
        first(reg_nm ORDER BY year DESC, week DESC NULLS LAST, issued_at DESC, count_id DESC) AS current_nm
    FROM named JOIN lineages USING (publisher_id, reg_nm)
    GROUP BY ALL
)
SELECT publisher_id, reg_nm, lineage_nm, lineage_size, current_nm
FROM lineages JOIN newest USING (publisher_id, lineage_nm)
