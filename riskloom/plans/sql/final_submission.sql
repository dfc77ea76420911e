-- The held-out customers' blended probabilities.
-- uses: weighted_ensemble
SELECT customer_id, probability AS default_probability FROM weighted_ensemble WHERE split_name = 'test'
