-- Flags for the time of an application and the age of the account.
SELECT
    row_no,
    customer_ref AS customer_id,
    IF(application_hour BETWEEN 9 AND 17, 1, 0) AS business_hours,
    IF(application_hour NOT BETWEEN 6 AND 21, 1, 0) AS late_night_application,
    IF(application_day_of_week IN (1, 2, 3), 1, 0) AS mid_week,
    IF(application_day_of_week = 0, 1, 0) AS is_monday,
    IF(account_open_year >= 2024, 1, 0) AS new_account,
    IF(account_open_year <= 2020, 1, 0) AS mature_account,
    pow(2025 - account_open_year, 2) AS account_age_squared
FROM application_metadata
