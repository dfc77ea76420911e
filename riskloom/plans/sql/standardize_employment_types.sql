-- Standard employment types.
-- uses: parsed_demographics
SELECT row_no, customer_id, employment_type FROM parsed_demographics
