"""Tests that large feature sets are prepared sequentially."""

from riskloom.preprocessing import preparation


def test_large_feature_sets_are_prepared_sequentially(small_dir, store, monkeypatch):
    original_encode = preparation.encode_by_split
    events = []

    def encode_and_record_events(*args):
        events.append("begun")
        encoded = original_encode(*args)
        events.append("ended")
        return encoded

    monkeypatch.setattr(preparation, "SIDE_BY_SIDE_ROWS", 100, raising=False)
    monkeypatch.setattr(preparation, "encode_by_split", encode_and_record_events)
    feature_lists = {"v1": ["credit_score_rank_pct"], "v3": ["age"]}
    reports = preparation.prepare(store, small_dir, feature_lists, feature_lists)
    assert events == ["begun", "ended"] * 2
    assert {
        name: report["columns"] for name, report in reports.items()
    } == feature_lists
