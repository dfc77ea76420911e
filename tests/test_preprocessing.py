"""Tests for fitting, saving and applying preprocessors, and for the feature matrices they produce."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.features.sets import FEATURE_SETS
from riskloom.plans.encoding import (
    align_to_feature_list,
    choose_encodings,
    simple_preprocessing,
)
from riskloom.plans.matrices import prepare_listed_features
from riskloom.preprocessing.levels import choose_encoding
from riskloom.preprocessing.matrix import FeatureMatrix, sanitize_names
from riskloom.preprocessing.preparation import get_prepared_store
from riskloom.preprocessing.preprocessor import Preprocessor
from riskloom.preprocessing.simple import SimplePreprocessor
from tests.comparing import get_expected_rows, records, create_table

SCHEMA = (
    "customer_id long, default_label long, amount double, same long, none double, "
    "education string, pair string, cased string, region string, officer string"
)
AMOUNTS = [None if number % 4 == 0 else float(number**2) for number in range(60)]


@pytest.fixture
def training(spark):
    rows = [
        (
            i,
            int(i % 12 < 6),
            AMOUNTS[i],
            7,
            None,
            ["Graduate", "High School", "Abroad", None][i % 4],
            "ab"[i % 2],
            ["x", "X", "it's `odd`"][i % 3],
            f"r{i % 12}",
            f"o{min(i, 40)}",
        )
        for i in range(60)
    ]
    return create_table(spark, rows, SCHEMA)


def encode(preprocessor, df) -> dict:
    cells_df = preprocessor.transform(df, ["customer_id"]).cells([])
    return {cell["feature"]: cell["feature_value"] for cell in records(cells_df)}


def test_reloaded_preprocessor_encodes_seen_and_unseen_values(
    spark, store, training, either_size
):
    Preprocessor.fit(training).save(store)
    preprocessor = Preprocessor.load(store)
    median = np.median([amount for amount in AMOUNTS if amount is not None])
    imputed = np.array([median if amount is None else amount for amount in AMOUNTS])

    seen_df = create_table(
        spark, [(1, 0, 100.0, 9, 4.0, "Abroad", "b", "X", "r0", "o40")], SCHEMA
    )
    expected = {
        "num__amount": (100 - imputed.mean()) / imputed.std(),
        "num__same": 2,
        "num__none": 4,
        "ord_education__education": 2,
        "cat_onehot__pair_b": 1,
        "cat_onehot__cased_X": 1,
        "cat_onehot__cased_it's `odd`": 0,
        "cat_onehot__cased_x": 0,
        "cat_target__region": 0.75,
        "cat_freq__officer": 1 / 3,
    }
    assert preprocessor.feature_names == list(expected)
    assert encode(preprocessor, seen_df) == pytest.approx(expected)

    unseen_df = create_table(
        spark, [(2, 0, math.nan, None, None, "new", "new", None, "new", "new")], SCHEMA
    )
    fallbacks = {
        "num__amount": (median - imputed.mean()) / imputed.std(),
        "ord_education__education": -1,
    }
    fallbacks["cat_target__region"] = 0.5
    assert encode(preprocessor, unseen_df) == pytest.approx(
        dict.fromkeys(expected, 0) | fallbacks
    )
    assert set(encode(preprocessor, seen_df.select("customer_id")).values()) == {0}


def test_frequency_encoding_replaces_target_encoding_without_label(training):
    assert Preprocessor.fit(training, ["region"], use_label=False).feature_names == [
        "cat_freq__region"
    ]


def test_encoding_cardinality_thresholds():
    encodings = [
        choose_encoding("state", cardinality) for cardinality in (10, 11, 30, 31)
    ]
    assert encodings == ["onehot", "target", "target", "frequency"]
    assert {
        choose_encoding(name, 99)
        for name in ("education", "any_category", "x_score_bin_y")
    } == {"ordinal"}


def test_sanitize_names_removes_special_characters_and_avoids_collisions():
    names = ["a [old]", "a_old", "{}", "a_old_1", "A/old", "num__x\xa0'y'"]
    assert sanitize_names(names) == [
        "a_old",
        "a_old_1",
        "feature_2",
        "a_old_1_1",
        "A_old",
        "num_x_y",
    ]


def test_encodings_chosen_for_v2(spark, awkward_dir):
    distinct_values = {}
    for query_name in ("clean_customers", "feature_set_v2", "segment_statistics"):
        rows = get_expected_rows(awkward_dir, query_name)
        distinct_values |= {name: {row[name] for row in rows} for name in rows[0]}
    counts = {
        name: len(values)
        for name, values in distinct_values.items()
        if any(isinstance(v, str) for v in values)
    }
    encodings = {
        row.column_name: row for row in choose_encodings(spark, awkward_dir).collect()
    }
    assert {name: row.level_count for name, row in encodings.items()} == counts
    assert encodings["currency_code"][1:] == (2, "onehot", 1)
    assert encodings["loan_amount_bin"][1:] == (
        counts["loan_amount_bin"],
        "onehot",
        counts["loan_amount_bin"],
    )
    assert encodings["state"].encoding == "target"


def test_matrices_contain_only_listed_features(spark, awkward_dir, store):
    cleaned_rows = get_expected_rows(awkward_dir, "clean_customers")
    usage = prepare_listed_features(spark, awkward_dir, store.root).collect()
    assert Counter(row.is_used for row in usage).keys() == {True, False}
    for name, features in FEATURE_SETS.items():
        listed_rows = [row for row in usage if row.feature_set == name]
        assert [row.list_position for row in listed_rows] == list(
            range(1, len(listed_rows) + 1)
        )
        for row in listed_rows:
            assert row.is_used == (
                row.feature_name in features or row.feature_name in cleaned_rows[0]
            )
            assert row.rows_written == len(cleaned_rows) * row.is_used
        preprocessor = Preprocessor.load(
            get_prepared_store(store, name) / "preprocessing"
        )
        assert preprocessor.columns == [
            row.feature_name for row in listed_rows if row.is_used
        ]
        assert (
            FeatureMatrix.load(get_prepared_store(store, name)).feature_names
            == preprocessor.feature_names
        )


def test_simple_preprocessor_fits_without_label_and_drops_first_category(
    spark, training, store, either_size
):
    SimplePreprocessor.fit(
        training.select("customer_id", "education", "same", "pair")
    ).save(store)
    reloaded = SimplePreprocessor.load(store)
    names = [
        "num__same",
        "cat__education_Graduate",
        "cat__education_High School",
        "cat__education_nan",
        "cat__pair_b",
    ]
    assert sorted(map(tuple, reloaded.names.collect())) == list(enumerate(names))
    rows = [(1, None, 9, "b"), (2, "Abroad", None, "new")]
    batch_df = create_table(
        spark, rows, "id long, education string, same long, pair string"
    )
    vectors = {
        row.id: list(row.features.toArray())
        for row in reloaded.vectors(batch_df, ["id"]).collect()
    }
    assert vectors == {1: [2, 0, 0, 1, 1], 2: [0] * 5}
