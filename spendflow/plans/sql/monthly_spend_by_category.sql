SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(inventory) AS inventory,
    sum(material) AS material, sum(invesment) AS invesment, sum(equipment) AS equipment, sum(operation) AS operation,
    sum(rent) AS rent, sum(employee) AS employee, sum(utilities) AS utilities, sum(personal) AS personal,
    sum("none") AS "none", sum(total) AS total
FROM daily_rows GROUP BY 1, 2
