SELECT depot, scan_month, count(*) AS exported_rows, count(*) AS imported_rows,
    sum(charge)::DECIMAL(17, 2) AS charge_total,
        coalesce(sum(length(note)), 0)::BIGINT AS note_chars,
    coalesce(sum(len(marks)), 0)::BIGINT AS mark_count
FROM payloads WHERE is_source GROUP BY ALL
