-- The encoded features of new applications.
-- uses: encoded_new_cells
SELECT customer_id, feature, feature_value FROM encoded_new_cells
