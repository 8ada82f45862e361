-- Daily spend per store-day from the bill lines, all columns but the run
-- time process_timestamp. Expects the view bill_items (bill_items.sql).
SELECT store_id, date,
    coalesce(sum(total) FILTER (WHERE type = 'inventory'), 0.0) AS inventory,
    coalesce(sum(total) FILTER (WHERE type = 'material'), 0.0) AS material,
    coalesce(sum(total) FILTER (WHERE type = 'invesment'), 0.0) AS invesment,
    coalesce(sum(total) FILTER (WHERE type = 'equipment'), 0.0) AS equipment,
    coalesce(sum(total) FILTER (WHERE type = 'operation'), 0.0) AS operation,
    coalesce(sum(total) FILTER (WHERE type = 'rent'), 0.0) AS rent,
    coalesce(sum(total) FILTER (WHERE type = 'employee'), 0.0) AS employee,
    coalesce(sum(total) FILTER (WHERE type = 'utilities'), 0.0) AS utilities,
    coalesce(sum(total) FILTER (WHERE type = 'personal'), 0.0) AS personal,
    coalesce(sum(total) FILTER (WHERE type = 'none'), 0.0) AS "none",
    sum(total) FILTER (WHERE type IN ('inventory', 'material', 'invesment', 'equipment', 'operation', 'rent',
                                      'employee', 'utilities', 'personal', 'none')) AS total
FROM bill_items
WHERE issuer IS NOT NULL AND issuer <> 'unknown' AND date IS NOT NULL
GROUP BY store_id, date
