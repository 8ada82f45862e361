WITH per_store AS (
    SELECT store_id, sum(inventory) AS inventory, sum(material) AS material, sum(invesment) AS invesment,
        sum(equipment) AS equipment, sum(operation) AS operation, sum(rent) AS rent, sum(employee) AS employee,
        sum(utilities) AS utilities, sum(personal) AS personal, sum("none") AS "none", sum(total) AS all_spend
    FROM daily_rows GROUP BY store_id
),
long AS (
    UNPIVOT per_store ON inventory, material, invesment, equipment, operation, rent, employee, utilities, personal, "none"
    INTO NAME category VALUE spend
)
SELECT store_id, category, spend, CASE WHEN all_spend <> 0 THEN spend / all_spend END AS share FROM long
