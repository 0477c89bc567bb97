"""Tests for report queries against hand-calculated results, using small inputs that cover each rule's boundary cases."""

import pytest

from matchlytics.plans import catalog
from tests.builders import event, line, record, team, write_tables
from tests.support import assert_same_rows

DUEL = 1
FOUL = 2
FREE_KICK = 3
OTHER = 7
PASS = 8
SHOT = 10
GOAL, ACCURATE, WON = [101, 1801], [1801], [703]
HOME, AWAY = 10, 20


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its rows against tuples in column order."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result_df = catalog.queries()[query_name](
            spark, write_tables(tmp_path, **tables)
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_event_at(
    second, player=1, event_code=PASS, tags=(), side=HOME, period="1H", **fields
) -> dict:
    return event(
        player,
        event_code,
        tags,
        event_sec=second,
        team_id=side,
        match_period=period,
        **fields,
    )


def make_match_record(match=1, home=HOME, away=AWAY, **fields) -> dict:
    return record(match, {str(home): team("home"), str(away): team("away")}, **fields)


def player(player_id, role="MD") -> dict:
    return {
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "player_role": role,
    }


def test_match_results(expect):
    events = [
        event(None, SHOT, GOAL, match_period=None),
        event(1, FREE_KICK, [101, 101, 1801]),
        event(1, OTHER, [102], team_id=AWAY),
        event(1, SHOT, GOAL, team_id=AWAY),
        # Not counted: an off-target shot, a goalkeeper event, a third team's goal, and one superseded by a correction.
        event(1, SHOT, [101]),
        event(1, OTHER, GOAL),
        event(1, SHOT, GOAL, team_id=30),
        event(1, SHOT, GOAL, event_uid=5),
        event(1, PASS, event_uid=5, match_id=2),
        event(match_id=4),
    ]
    two_home_teams = record(4, {"10": team("home"), "20": team("home")})
    records = [
        make_match_record(1, kickoff=None),
        make_match_record(1, AWAY, HOME),
        make_match_record(2, kickoff=None),
        make_match_record(3),
        two_home_teams,
    ]
    expected = [
        (1, 100, None, "10", "20", 3, 1, "home"),
        (2, 100, None, "10", "20", 0, 0, "draw"),
    ]
    expect("match_results", expected, match_events=events, match_records=records)


def test_league_table(expect):
    scoring_teams = {1: [1, 1], 2: [3], 3: [5], 4: [7, 7, 8], 5: [2]}
    events = [
        event(1, SHOT, GOAL, match_id=match, team_id=side)
        for match, sides in scoring_teams.items()
        for side in sides
    ]
    records = [
        make_match_record(match, 2 * match - 1, 2 * match) for match in range(1, 5)
    ]
    records += [
        make_match_record(5, 2, 1, competition_id=None),
        make_match_record(6, 2, 8),
    ]
    expected = [
        (100, "1", 1, 1, 0, 0, 2, 0, 3, 1),
        (100, "7", 1, 1, 0, 0, 2, 1, 3, 2),
        (100, "3", 1, 1, 0, 0, 1, 0, 3, 3),
        (100, "5", 1, 1, 0, 0, 1, 0, 3, 3),
        (100, "8", 2, 0, 1, 1, 1, 2, 1, 5),
        (100, "2", 2, 0, 1, 1, 0, 2, 1, 6),
        (100, "4", 1, 0, 0, 1, 0, 1, 0, 7),
        (100, "6", 1, 0, 0, 1, 0, 1, 0, 7),
    ]
    expect(
        "league_table",
        expected,
        match_events=[*events, event(match_id=6)],
        match_records=records,
    )


def test_on_pitch_goal_difference(expect):
    teams = {"10": team("home", [1, 2], [3, 4], [(3, 2, 45)]), "20": team("away", [5])}
    # First-half stoppage time counts as minute 45, so it is attributed to the player substituted on at that minute.
    events = [
        make_event_at(2699, 1, SHOT, GOAL),
        make_event_at(2900, 5, SHOT, GOAL, AWAY),
        make_event_at(60, 1, SHOT, GOAL, period="E2"),
    ]
    untimed_goals = [
        make_event_at(None, 1, SHOT, GOAL),
        make_event_at(1, 1, SHOT, GOAL, period="P"),
    ]
    expected = [
        (1, "10", 1, 90, 2, 1, 1),
        (1, "10", 2, 45, 1, 0, 1),
        (1, "10", 3, 45, 1, 1, 0),
        (1, "20", 5, 90, 1, 2, -1),
    ]
    expect(
        "on_pitch_goal_difference",
        expected,
        match_events=events + untimed_goals,
        match_records=[record(1, teams)],
    )


def test_teammate_minutes(expect):
    first_match = record(
        1, {"10": team("home", [0, 1, 2], [3, 4], [(3, 2, 60), (4, 1, 93)])}
    )
    events = [
        event(1, PASS, ACCURATE),
        event(2, PASS),
        event(1, PASS, ACCURATE, match_id=2),
    ]
    expected = [("10", 1, 2, 2, 150, 0.125), ("10", 1, 3, 1, 30, None)]
    expect(
        "teammate_minutes",
        expected,
        match_events=events,
        match_records=[first_match, record(2, {"10": team(lineup=[2, 1])})],
    )


def test_substitution_impact(expect):
    roster = team("home", [1], [2], [(3, 4, None), (2, 1, 60)])
    team_shots = [
        make_event_at(second, 1, SHOT, period="2H")
        for second in (0, 899, 900, 1799, 1800)
    ]
    opponent_shots = [
        make_event_at(2699, 1, SHOT, side=AWAY),
        make_event_at(2800, 1, SHOT, side=AWAY),
        make_event_at(1000, 1, SHOT, side=30, period="2H"),
    ]
    excluded_events = [
        make_event_at(1000, 1, SHOT, side=None, period="2H"),
        make_event_at(1000, 1, FREE_KICK, period="2H"),
    ]
    expected = [(1, "10", 1, 2, 1, 60, 2, 2, 1, 1)]
    expect(
        "substitution_impact",
        expected,
        match_events=team_shots + opponent_shots + excluded_events,
        match_records=[record(1, {"10": roster})],
    )


def test_possession_chains(expect):
    events = [
        *(
            make_event_at(1),
            make_event_at(2, 5, DUEL, side=AWAY),
            make_event_at(3),
            make_event_at(4, 1, SHOT, GOAL),
        ),
        make_event_at(5),
        *(make_event_at(6, 1, FREE_KICK, GOAL), make_event_at(7)),
        make_event_at(7, side=AWAY),
        *(
            make_event_at(0, period="2H"),
            make_event_at(float("nan")),
            make_event_at(3.5, side=None),
        ),
    ]
    expected = [
        (1, "1H", 1, HOME, 1.0, 4.0, 3, 2, True, True),
        (1, "1H", 2, HOME, 5.0, 5.0, 1, 1, False, False),
        (1, "1H", 3, HOME, 6.0, 7.0, 2, 1, False, True),
        (1, "1H", 4, AWAY, 7.0, 7.0, 1, 1, False, False),
        (1, "2H", 1, HOME, 0.0, 0.0, 1, 1, False, False),
    ]
    expect("possession_chains", expected, match_events=events)


def test_pass_network(expect):
    completed_passes = [
        make_event_at(1, 1, PASS, [302, 1801]),
        make_event_at(2, 2, PASS, ACCURATE),
        make_event_at(3, 1, DUEL),
    ]
    # Excluded: inaccurate, self-pass, unknown receiver, unknown passer, pass to an opponent, last event of the period.
    excluded_passes = [
        make_event_at(4, 1),
        *(make_event_at(5, player_id, PASS, ACCURATE) for player_id in (2, 2, 0, 1)),
        make_event_at(6, 5, PASS, ACCURATE, AWAY),
    ]
    later_events = [
        make_event_at(0, 6, side=AWAY, period="2H"),
        make_event_at(1, 1, PASS, ACCURATE, match_id=2),
        make_event_at(1, 2, FOUL, match_id=2),
    ]
    expect(
        "pass_network",
        [(HOME, 1, 2, 2, 1, 2), (HOME, 2, 1, 1, 0, 1)],
        match_events=completed_passes + excluded_passes + later_events,
    )


def test_key_pass_conversion(expect):
    events = [
        *(
            make_event_at(0, 1, PASS, [302]),
            make_event_at(5, 2, PASS, [302]),
            make_event_at(6, 5, SHOT, side=AWAY),
            make_event_at(10.0004, 3, SHOT, GOAL),
        ),
        *(make_event_at(100, 1, PASS, [302]), make_event_at(110.001, 3, SHOT, GOAL)),
        *(
            make_event_at(200, 1, PASS, [302]),
            make_event_at(201, 0, PASS, [302]),
            make_event_at(202, 3, SHOT),
            make_event_at(203, 3, SHOT, GOAL),
        ),
        *(
            make_event_at(300, 1, PASS, [302]),
            make_event_at(301, 3, SHOT, GOAL, period="2H"),
        ),
    ]
    expect(
        "key_pass_conversion",
        [(1, 4, 2, 1, 0.5), (2, 1, 1, 1, 1.0)],
        match_events=events,
    )


def test_duel_head_to_head(expect):
    events = [
        *(make_event_at(59.5, 5, DUEL, WON), make_event_at(60.5, 2, DUEL, side=AWAY)),
        *(make_event_at(100, 5, DUEL, WON), make_event_at(100, 2, DUEL, WON, AWAY)),
        *(make_event_at(200, 5, DUEL), make_event_at(201.001, 2, DUEL, WON, AWAY)),
        # The middle duel is equally close in time to the other two; the one loaded first wins the tie-break.
        *(
            make_event_at(300.5, 7, DUEL, WON, AWAY),
            make_event_at(300, 5, DUEL),
            make_event_at(299.5, 8, DUEL, side=AWAY),
        ),
        *(
            make_event_at(400, 5, DUEL),
            make_event_at(400.1, 0, DUEL, side=AWAY),
            make_event_at(400.2, 2, DUEL, side=AWAY),
        ),
    ]
    expect(
        "duel_head_to_head",
        [(2, 5, 2, 0, 1, 1), (5, 7, 1, 0, 1, 0)],
        match_events=events,
    )


def test_roster_validation(expect):
    home_lineup = list(range(1, 12))
    away_lineup = list(range(21, 32))
    records = [
        record(1, {"10": team("home", home_lineup, [12], [(12, 1, 0), (1, 12, 90)])}),
        record(
            1,
            {
                "10": team("home", home_lineup, [None], [(99, 1, 91)]),
                "20": team("away", away_lineup, [1], [(1, 21, -1)]),
            },
        ),
        record(None, {"10": team("home", [*home_lineup[1:], 2])}),
        record(4, {}),
    ]
    expected = [
        *(
            (2, "10", problem, 1)
            for problem in (
                "null_player",
                "listed_twice",
                "unlisted_substitute",
                "past_90",
            )
        ),
        *((2, "20", problem, 1) for problem in ("listed_twice", "bad_minute")),
        *((3, "10", problem, None) for problem in ("lineup_size", "listed_twice")),
        (4, "", "no_teams", 4),
    ]
    expect("roster_validation", expected, match_records=records)


def test_roster_event_reconciliation(expect):
    teams = {
        "10": team("home", [1, 2], [3], goals="1"),
        "20": team("away", [5], goals="null"),
    }
    records = [
        record(1, teams | {"30": team("away", [6], goals=" 1")}),
        record(2, teams),
    ]
    events = [
        *(event(player_id, SHOT, GOAL) for player_id in (0, 1, 5, 6, 6)),
        event(3),
        event(4),
        event(4),
        event(9, match_id=3),
    ]
    expected = [
        (1, 2, "goals_differ", 0, 0, 1),
        (1, 3, "not_on_pitch", 1, 0, 1),
        (1, 4, "unlisted", 2, 0, None),
        (1, 5, "goals_differ", 1, 1, 0),
    ]
    expect(
        "roster_event_reconciliation",
        expected,
        match_events=events,
        match_records=records,
    )


def test_feed_archive_reconciliation(expect):
    archive_events = [
        event(tags=[302, 1801], event_uid=1),
        event(tags=None, event_uid=2),
        event(2, event_uid=3),
    ]
    archive_events += [
        event(event_uid=3),
        event(event_uid=4),
        event(event_uid=5),
        event(),
    ]
    feed_events = [
        event(tags=[1801, 302, 302], event_uid=1),
        event(9, event_uid=2),
        event(event_uid=2),
        event(2, event_uid=3),
    ]
    feed_events += [event(event_uid=4, match_id=2), event()]
    expected = [(1, 2, 0, 2, 1), (2, 0, 1, 0, 0)]
    expect(
        "feed_archive_reconciliation",
        expected,
        match_events=archive_events,
        feed_lines=[line(row) for row in feed_events],
    )


def test_event_quality_report(expect):
    file_a_events = [
        event(1, PASS, ACCURATE, event_uid=7),
        event(None, SHOT, None),
        event(0, DUEL, [1801, 1802]),
    ]
    file_b_events = [
        event(2, DUEL, [701], event_uid=7, match_id=9),
        event(1, FOUL, match_id=None),
    ]
    events = [
        {**row, "archive_file": name}
        for name, rows in (("a", file_a_events), ("b", file_b_events))
        for row in rows
    ]
    expected = [("a", 3, 1, 1, 0, 0, 0, 1, 1, 1), ("b", 2, 1, 0, 1, 1, 1, 0, 0, 0)]
    expect(
        "event_quality_report",
        expected,
        match_events=events,
        match_records=[record(1)] * 2,
        players=[player(1)] * 2,
    )


def test_per_90_rates(expect):
    teams = {"10": team("home", [0, 1], [2, 3], [(2, 1, 60)])}
    actions = [
        (PASS, [302]),
        (PASS, []),
        (DUEL, WON),
        (SHOT, GOAL),
        (FREE_KICK, GOAL),
        (FOUL, []),
    ]
    # Minutes count for match 2 because it has an event, even with a null player ID; match 3 has none and is excluded.
    events = [
        *(event(2, *action) for action in actions),
        event(3),
        event(None, match_id=2),
        event(2, match_id=9),
    ]
    expected = [
        (1, 120, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (2, 60, 3.0, 1.5, 1.5, 1.5, 3.0, 1.5),
    ]
    expect(
        "per_90_rates",
        expected,
        match_events=events,
        match_records=[record(match, teams) for match in (1, 2, 3)],
    )


def test_role_percentiles(expect):
    events = [
        event(1),
        event(2),
        event(3),
        *(event(player_id, PASS, ACCURATE) for player_id in range(7) if player_id != 1),
    ]
    players = [*map(player, range(5)), player(5, "md"), player(6, None)]
    expected = [
        (1, "pass_accuracy", "MD", 0.0, 4, 0.0),
        (2, "pass_accuracy", "MD", 0.5, 4, 1 / 3),
        (3, "pass_accuracy", "MD", 0.5, 4, 1 / 3),
        (4, "pass_accuracy", "MD", 1.0, 4, 1.0),
        (4, "duel_effectiveness", "MD", 1.0, 1, 0.0),
        (5, "pass_accuracy", "md", 1.0, 1, 0.0),
    ]
    expect(
        "role_percentiles",
        expected,
        match_events=[*events, event(4, DUEL, WON)],
        players=players,
    )


def test_role_leaderboard(expect):
    events = [event(player_id, PASS, ACCURATE) for player_id in range(14)]
    events += [
        event(12, PASS, ACCURATE, match_id=2),
        event(11, PASS, ACCURATE, match_id=3),
    ]
    players = [*map(player, range(13)), player(12), player(13, "GK")]
    expected = [
        (100, "GK", 1, 13, "Player 13", 1, 0.25),
        (100, "MD", 1, 12, "Player 12", 2, 0.5),
        *(
            (100, "MD", player_id + 1, player_id, f"Player {player_id}", 1, 0.25)
            for player_id in range(1, 10)
        ),
    ]
    records = [record(1), record(2), record(2, competition_id=7)]
    expect(
        "role_leaderboard",
        expected,
        match_events=events,
        match_records=records,
        players=players,
    )


def test_player_of_the_match(expect):
    rosters = {
        1: team("home", [0, 1, 2], [3, 4], [(4, 1, 45)]),
        2: team("home", [8, 7]),
    }
    records = [record(match, {"10": roster}) for match, roster in rosters.items()]
    # Players 0, 1, 3 and 9 contribute twice as much as player 2, but 0 is unknown, 1 has their
    # contribution halved for playing 45 minutes, 3 is an unused substitute and 9 is not on the roster.
    events = [
        event(player_id, *action)
        for player_id in (0, 1, 3, 9)
        for action in ((PASS, ACCURATE), (DUEL, WON))
    ]
    events += [event(2, PASS, ACCURATE), event(8, match_id=2), event(7, match_id=2)]
    expected = [(1, 2, "Player 2", "10", 0.2625), (2, 7, None, "10", 0.0)]
    expect(
        "player_of_the_match",
        expected,
        match_events=events,
        match_records=records,
        players=[player(2)] * 2,
    )


def test_ratio_rollup(expect):
    included_events = [
        event(1, PASS, ACCURATE),
        event(0),
        event(0),
        event(5, DUEL, [702], team_id=AWAY),
    ]
    excluded_events = [event(None), event(team_id=None), event(match_id=9)]
    expected = [
        ("player", 100, HOME, 0, 2, 0.0, None, None, None),
        ("player", 100, HOME, 1, 1, 1.0, None, None, None),
        ("player", 100, AWAY, 5, 1, None, 0.5, None, None),
        ("team", 100, HOME, None, 3, 0.33333, None, None, None),
        ("team", 100, AWAY, None, 1, None, 0.5, None, None),
        ("competition", 100, None, None, 4, 0.33333, 0.5, None, None),
        ("all", None, None, None, 4, 0.33333, 0.5, None, None),
    ]
    expect(
        "ratio_rollup",
        expected,
        match_events=included_events + excluded_events,
        match_records=[record(1)],
    )


def test_team_match_scores(expect):
    home_events = [
        event(1, PASS, [302, 1801]),
        event(None),
        event(0),
        event(1, SHOT, ACCURATE),
        event(1, FOUL, [102]),
    ]
    away_events = [
        event(5, team_id=AWAY),
        event(5, FREE_KICK, GOAL, team_id=AWAY, sub_event_code=35),
    ]
    expected = [
        (1, HOME, 3, 1, 1, 1, 0.5, None, 0.5, None, 0.75),
        (1, AWAY, 1, 0, 0, 0, 0.0, None, None, 2.0, 0.25),
        (2, HOME, 0, 0, 0, 0, None, 1.0, None, None, None),
    ]
    expect(
        "team_match_scores",
        expected,
        match_events=[
            *home_events,
            *away_events,
            event(team_id=None),
            event(1, DUEL, WON, match_id=2),
        ],
    )


def test_pitch_zone_profile(expect):
    def make_event_at_position(x, y, *action) -> dict:
        return event(None, *action, positions=[{"x": x, "y": y}])

    valid_events = [
        make_event_at_position(0, 19, PASS, ACCURATE),
        make_event_at_position(19, 0),
        make_event_at_position(20, 79, DUEL, WON),
        make_event_at_position(100, 80, SHOT, GOAL),
    ]
    invalid_events = [
        make_event_at_position(101, 50),
        make_event_at_position(-1, 50),
        make_event_at_position(50, None),
        event(positions=[]),
    ]
    expected = [
        (HOME, 0, 0, 2, 0.5, 0.5, None, None),
        (HOME, 1, 3, 1, 0.25, None, 1.0, None),
        (HOME, 4, 4, 1, 0.25, None, None, 1.0),
    ]
    expect("pitch_zone_profile", expected, match_events=valid_events + invalid_events)
