WITH r AS (
-- @agreement_level_report
)
SELECT account_code AS "Customer",
       account_name AS "Customer Name",
       subclass AS "Subclass",
       secondary_subclass AS "Secondary Subclass",
       owner_last_name AS "Last Name",
       owner_first_name AS "First Name",
       agreement_label AS "Agreement",
       multi_term_flag AS "MYD",
       multi_term_end_ts AS "MYD End",
       start_ts AS "Sub Start",
       end_ts AS "Sub End",
       contact_last_name AS "Contact Last Name",
       contact_first_name AS "Contact First Name",
       contact_email AS "Contact Email",
       contact_phone AS "Contact Phone",
       term_months AS "Length",
       term_type AS "Term",
       aar_pct AS "AAR%",
       order_type AS "Order Type",
       currency AS "FX",
       contract_value AS "Total Agreement Value",
       monthly_commitment AS "Monthly Commitment",
       value_doc AS "Value (Doc)",
       annualized_doc AS "Annualized (Doc)",
       renewal_doc AS "Renewal (Doc)",
       annualized_renewal_doc AS "Annualized Renewal (Doc)",
       value_usd AS "Value (USD)",
       annualized_usd AS "Annualized (USD)",
       renewal_usd AS "Renewal (USD)",
       annualized_renewal_usd AS "Annualized Renewal (USD)"
FROM r
