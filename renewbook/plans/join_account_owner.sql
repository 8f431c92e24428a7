SELECT a.account_id, a.position_id, c.contact_id AS owner_contact_id, NULLIF(c.last_name, '') AS owner_last_name,
       NULLIF(c.first_name, '') AS owner_first_name, NULLIF(c.job_title, '') AS owner_job_title
FROM account a JOIN sales_position p ON p.position_id = a.position_id
JOIN contact c ON c.contact_id = p.employee_id
