"""Meta-features, stacking and weighted blending of model scores."""
