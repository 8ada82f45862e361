SELECT lines, count(*) AS bills FROM (SELECT bill_id, count(*) AS lines FROM bill_items GROUP BY bill_id) GROUP BY lines
