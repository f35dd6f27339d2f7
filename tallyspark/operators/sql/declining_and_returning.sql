-- Accounts both declining and returning a lot, joined on the account.
SELECT d.customer_id, d.branch_group AS decline_branch_group, r.branch_group AS return_branch_group,
       d.change_value, d.change_pct, r.return_rate_pct
FROM ({declining_accounts}) d
JOIN ({return_risk}) r ON d.customer_id = r.customer_id
ORDER BY d.customer_id, return_branch_group
