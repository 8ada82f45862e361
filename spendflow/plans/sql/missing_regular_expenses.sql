WITH spend AS (
    UNPIVOT (SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(inventory) AS inventory,
        sum(material) AS material, sum(invesment) AS invesment, sum(equipment) AS equipment,
        sum(operation) AS operation, sum(rent) AS rent, sum(employee) AS employee, sum(utilities) AS utilities,
        sum(personal) AS personal, sum("none") AS "none" FROM daily_rows GROUP BY 1, 2)
    ON COLUMNS(* EXCLUDE (store_id, month)) INTO NAME category VALUE amount
), paid AS (SELECT * FROM spend WHERE amount > 0)
SELECT c.store_id, c.category, CAST(c.month + INTERVAL 1 MONTH AS DATE) AS month,
    (a.amount + b.amount + c.amount) / 3 AS usual_spend
FROM paid a
JOIN paid b ON a.store_id = b.store_id AND a.category = b.category AND b.month = a.month + INTERVAL 1 MONTH
JOIN paid c ON a.store_id = c.store_id AND a.category = c.category AND c.month = a.month + INTERVAL 2 MONTH
WHERE NOT EXISTS (SELECT 1 FROM paid d WHERE d.store_id = a.store_id AND d.category = a.category
        AND d.month = a.month + INTERVAL 3 MONTH)
    AND a.month + INTERVAL 3 MONTH < (SELECT date_trunc('month', max(created_at)::TIMESTAMP) FROM bills)
