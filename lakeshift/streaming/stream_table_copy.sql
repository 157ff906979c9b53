SELECT depot, scan_month, count(*) AS row_count, sum(charge)::DECIMAL(17, 2) AS charge_total,
    max(scanned_at) AS last_scanned_at
FROM payloads WHERE is_source GROUP BY ALL
