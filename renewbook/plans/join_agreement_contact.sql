SELECT g.agreement_id, c.contact_id, NULLIF(c.last_name, '') AS contact_last_name,
       NULLIF(c.first_name, '') AS contact_first_name, NULLIF(c.email, '') AS contact_email,
       NULLIF(c.phone, '') AS contact_phone
FROM agreement g JOIN contact c ON c.person_id = g.person_id
