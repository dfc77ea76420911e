-- Each customer's greatest label.
SELECT customer_ref AS customer_id, max(default_label) AS label FROM application_metadata GROUP BY 1
