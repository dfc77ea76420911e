"""Feature set definitions. The sets differ deliberately so that the models' errors are less correlated."""

from collections.abc import Iterable, Mapping

from riskloom.features import lending, peers, population, transforms
from riskloom.features.derive import Features, feature_names, select_features

ADVANCED_RATIOS = lending.COST_RATIOS | population.RANGE_SCORES
POPULATION_STATISTICS = (
    population.ZSCORES | population.QUARTILE_LABELS | peers.MEDIAN_DISTANCES
)

# Broad set: ranks, ratios and population statistics.
V1 = (
    lending.BASE
    | population.PERCENTILE_RANKS
    | peers.GROUP_RANKS
    | ADVANCED_RATIOS
    | POPULATION_STATISTICS
)

V1_EXTRAS = (
    transforms.SKEW_AND_POLYNOMIAL_TERMS
    | peers.PEER_ZSCORES
    | lending.AMOUNT_CATEGORIES
    | lending.TIMING
    | lending.RULE_SCORES
    | lending.REPAYMENT
)
V1_PLUS = V1 | V1_EXTRAS

# Aggregate-heavy set: group statistics, power transforms and feature crosses.
V2 = (
    lending.BASE
    | peers.STATE_STATISTICS
    | peers.SEGMENT_STATISTICS
    | peers.LOAN_BIN_MEANS
    | transforms.POWER_TRANSFORMS
    | lending.CATEGORY_CROSSES
)

# Simple set: row-wise features only, so it can be computed on a stream.
V3 = (
    lending.RECOMPUTED_RATIOS
    | lending.BASE
    | lending.CAPACITY
    | {"credit_score_category": lending.CREDIT_SCORE_BAND}
    | lending.AMOUNT_CATEGORIES
)

# Feature sets used for model training.
FEATURE_SETS = {"v1": V1, "v2": V2, "v3": V3}


def get_model_features(feature_set: str, statistics: Iterable[Mapping]) -> Features:
    """Return the named feature set with z-scores based on training statistics instead of the current batch."""
    zscores = population.build_training_zscores(statistics)
    features = {
        name: zscores.get(name, definition)
        for name, definition in FEATURE_SETS[feature_set].items()
    }
    return select_features(features, feature_names(features))
