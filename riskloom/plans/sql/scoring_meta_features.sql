-- New applicants' meta-features, with 0 where there is no score.
-- uses: meta_features
SELECT coalesce(COLUMNS(* EXCLUDE (split_name)), 0) FROM meta_features WHERE split_name = 'new'
