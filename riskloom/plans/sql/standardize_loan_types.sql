-- Standard loan types.
-- uses: parsed_loans
SELECT customer_id, loan_type FROM parsed_loans
