-- Declining accounts labelled 'cliff' or 'proportional'.
SELECT customer_id, branch_group, y1_orders, y2_orders, change_value,
       CASE WHEN y2_orders <= y1_orders * 0.2 THEN 'cliff' ELSE 'proportional' END AS pattern
FROM ({declining_accounts})
ORDER BY change_value, customer_id
