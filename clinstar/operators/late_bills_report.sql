SELECT DISTINCT
    l.bill_id,
    l.encounter_id,
    l.allowed_amount,
    l.received_at,
    f.total_allowed_amount AS loaded_total,
    CAST(m.missing AS DECIMAL(22, 2)) AS missing_amount
FROM late_bills l
JOIN fact_encounter f ON f.encounter_id = l.encounter_id
JOIN (
    SELECT encounter_id, coalesce(sum(allowed_amount), 0) AS missing
    FROM (SELECT DISTINCT * FROM late_bills WHERE bill_id NOT IN (SELECT bill_id FROM billing))
    GROUP BY encounter_id
) m ON m.encounter_id = l.encounter_id
WHERE l.bill_id NOT IN (SELECT bill_id FROM billing)
