"""Test scoring with hand-calculated values for one match and property-based checks on generated events."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from matchlytics import Profile
from matchlytics.codes import EventCode, Tag
from matchlytics.operators.counters import (
    MATCH_PLAYER,
    SCORE_COUNTERS,
    count_events,
    merge_counters,
)
from matchlytics.operators.events import (
    events_of_type,
    events_with_tag,
    player_match_pairs,
)
from matchlytics.operators.rosters import with_playing_time
from matchlytics.operators.scores import (
    RATIOS,
    compute_match_scores,
    compute_player_metrics,
    with_scores,
)
from tests.builders import event, frame, record, team
from tests.support import assert_same_rows

EVENT_TYPE_IDS = {
    "pass": (8, 0),
    "duel": (1, 0),
    "shot": (10, 0),
    "kick": (3, 31),
    "penalty": (3, 35),
    "foul": (2, 0),
}

# Player ID -> event type -> one tag list per event.
MATCH = {
    1: {
        "pass": [[1801], [1801], [302, 1801], [1802], [302, 1802]],
        "duel": [[703], [702], [701]],
        "shot": [[101, 1801], [1801], [1802]],
        "penalty": [[101, 1801]],
        "kick": [[1802]],
        "foul": [[], []],
        "other": [[102]],
    },
    2: {"pass": [[1801]], "duel": [[601, 703], [703]], "shot": [[1802]]},
    3: {"pass": [[1802]], "duel": [[]], "shot": [[1801]], "penalty": [[1801]]},
    5: {"penalty": [[101, 1801]]},
    6: {"kick": [[1802]]},
    7: {"shot": [[101]], "kick": [None]},
    99: {"pass": [[1801]], "duel": [[703]], "shot": [[101, 1801]]},
}


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for player, tags_by_type in MATCH.items():
        for event_type, tag_lists in tags_by_type.items():
            code, sub_code = EVENT_TYPE_IDS.get(event_type, (7, 0))
            rows += [
                event(player, code, tags, sub_event_code=sub_code) for tags in tag_lists
            ]
    return frame(spark, "match_events", rows)


def collect_by_player(df, *columns):
    return {row[0]: row[1:] for row in df.select("player_id", *columns).collect()}


def test_intended_ratios_and_contribution(events):
    assert collect_by_player(compute_match_scores(events), *RATIOS, "contribution") == {
        1: (0.57143, 0.5, 0.5, 1.0, 0.64286),
        2: (1.0, 1.0, 0.0, None, 0.5),
        3: (0.0, 0.0, 0.5, 1.0, 0.375),
        5: (None, None, None, 2.0, 0.5),
        6: (None, None, None, 0.0, 0.0),
        7: (None, None, 0.0, None, 0.0),
        99: (1.0, 1.0, 1.0, None, 0.75),
    }


def test_fouls_and_own_goals_reduce_performance(events):
    scores = collect_by_player(
        compute_match_scores(events), "fouls", "own_goals", "performance"
    )
    assert scores[1] == (2, 1, pytest.approx(0.6042884))
    assert scores[2] == (0, 0, 0.5)


def test_legacy_scores_drop_players_and_ignore_free_kicks_fouls_and_own_goals(events):
    scores = collect_by_player(
        compute_match_scores(events, Profile.AS_WRITTEN), "contribution", "performance"
    )
    assert scores == {1: (0.39286, 0.39286), 3: (0.125, 0.125), 99: (0.75, 0.75)}


def test_legacy_metrics_require_all_four_ratios(events):
    metrics = collect_by_player(
        compute_player_metrics(count_events(events), Profile.AS_WRITTEN), *RATIOS
    )
    assert metrics == {1: (0.57143, 0.5, 0.5, 1.0), 3: (0.0, 0.0, 0.5, 1.0)}


def test_contribution_does_not_round_final_addition(spark):
    passes = [event(1, 8, [1801] * (n < 6)) for n in range(7)]
    duels = [event(1, 1, [703] * (n < 3)) for n in range(8)]
    scores_df = compute_match_scores(
        frame(spark, "match_events", [*passes, *duels, event(1, 3, [1801])])
    )
    assert (
        scores_df.first().contribution
        == round((1.23214 + 1.0) / 4, 5)
        != round(2.23214 / 4, 5)
    )


def test_playing_time_weights_apply_only_to_rostered_players(spark, events):
    records_df = frame(
        spark,
        "match_records",
        [record(1, {"10": team("home", [1, 2, 5], [3, 5], [(3, 2, 60)])})],
    )
    scores = collect_by_player(
        with_playing_time(compute_match_scores(events), records_df),
        "normalized_contribution",
    )
    assert [scores[player][0] for player in (1, 2, 3, 5, 99)] == pytest.approx(
        [0.675003, 1 / 3, 0.125, 0, 0.75]
    )
    assert set(
        collect_by_player(
            with_playing_time(compute_match_scores(events), records_df, "inner")
        )
    ) == {1, 2, 3, 5}


def test_type_and_tag_filters_select_shots_on_target(events):
    on_target_df = events_with_tag(events_of_type(events, EventCode.SHOT), Tag.ACCURATE)
    assert sorted(row.player_id for row in on_target_df.collect()) == [1, 1, 3, 99]


EVENT_STRATEGY = st.builds(
    event,
    st.integers(0, 2),
    st.sampled_from([*map(int, EventCode), None]),
    st.lists(st.sampled_from([*map(int, Tag), None]), max_size=4),
    sub_event_code=st.sampled_from([31, 35, None]),
)


@settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(EVENT_STRATEGY, min_size=10, max_size=60))
def test_intended_scores_are_bounded_and_invariant_to_order_and_batching(spark, rows):
    events_df = frame(spark, "match_events", rows)
    scores = compute_match_scores(events_df).collect()
    for row in scores:
        assert all(
            0 <= (row[name] or 0) <= max_value
            for name, max_value in zip(RATIOS, (1, 1.5, 1, 2), strict=True)
        )
        assert row.performance <= row.contribution

    reversed_rows = [{**row, "tags": row["tags"][::-1]} for row in reversed(rows)]
    partial_counts = (
        count_events(frame(spark, "match_events", reversed_rows[start::2]))
        for start in (0, 1)
    )
    output_cols = (
        *MATCH_PLAYER,
        *SCORE_COUNTERS,
        *RATIOS,
        "contribution",
        "performance",
    )
    merged_df = with_scores(merge_counters(MATCH_PLAYER, *partial_counts))
    assert_same_rows(
        merged_df.select(*output_cols),
        compute_match_scores(events_df).select(*output_cols),
        tolerance=0,
    )


def test_player_match_pairs_keep_duplicates_and_drop_null_ids(spark):
    events_df = frame(
        spark,
        "match_events",
        [event(7), event(7), event(None), event(8, match_id=None)],
    )
    assert player_match_pairs(events_df).collect() == [(7, 1), (7, 1)]
