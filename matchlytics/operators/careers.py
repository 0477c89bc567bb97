"""Player history across matches: appearances, rolling form, ratings and team spells."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.matches import with_match_details
from matchlytics.operators.rosters import get_first_roster_entries
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.operators.versions import first_records
from matchlytics.sources.storage import materialize

# Powers of two up to this exponent, and their inverses, are well inside the range of a double.
_RATING_BLOCK = 600


def appearances(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Return each known player's performance in every match with a known kickoff."""
    scores_with_kickoff = with_match_details(
        filter_known_players(scores), records, "kickoff"
    )
    return scores_with_kickoff.select("player_id", "match_id", "kickoff", "performance")


def player_form(player_appearances: DataFrame, window_size: int = 5) -> DataFrame:
    """Number each player's appearances and add the previous performance and a rolling mean over ``window_size`` matches."""

    def build_form_columns(player_window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_performance": F.lag("performance").over(player_window),
            "form": F.avg("performance").over(
                player_window.rowsBetween(1 - window_size, 0)
            ),
        }

    return (
        _career_sequences(player_appearances)
        .trailing(window_size, build_form_columns)
        .withColumn("match_no", F.expr("int(earlier + 1)"))
        .select(
            "player_id",
            "match_id",
            "kickoff",
            "match_no",
            "performance",
            "previous_performance",
            "form",
        )
    )


def rating_history(player_appearances: DataFrame) -> DataFrame:
    """Add a rating: the exponential moving average of performance, starting at 0 with a smoothing factor of 0.5.

    The recurrence unrolls to a sum of performances weighted by powers of two, so a running sum
    replaces the loop. The weights restart in each block of matches to avoid overflow, and the
    rating at the end of a block is carried into the next. Two carry passes are enough, because
    the weight of anything older underflows a double.
    """
    block_offset = f"earlier % {_RATING_BLOCK}"
    block_window = Window.partitionBy(
        "player_id", F.expr(f"earlier DIV {_RATING_BLOCK}")
    ).orderBy("kickoff", "match_id")
    weighted_sum = F.sum(F.expr(f"performance * pow(2, {block_offset})")).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    decay = F.expr(f"pow(2, -({block_offset}))")
    careers = _career_sequences(player_appearances).with_columns(
        in_block=F.coalesce(weighted_sum, F.lit(0.0)) * decay
    )
    careers = careers.with_columns(rating_before=F.col("in_block"))
    prev_block_rating = RunningAggregate(
        "nearest",
        f"IF({block_offset} = {_RATING_BLOCK - 1}, (rating_before + performance) / 2, NULL)",
    )
    for carry_col in ("first_carry", "second_carry"):
        careers = careers.with_running(**{carry_col: prev_block_rating})
        careers = careers.with_columns(
            rating_before=F.col("in_block") + F.coalesce(carry_col, F.lit(0.0)) * decay
        )
    return careers.rows.selectExpr(
        *player_appearances.columns,
        "rating_before",
        "(rating_before + performance) / 2 AS rating_after",
    )


def team_spells(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Build each player's team history (SCD Type 2) from rosters, with match counts and mean performance per spell.

    A spell ends when the player is first listed for another team, so returning to a team starts a new spell.
    """
    dated_matches = first_records(records).filter("kickoff IS NOT NULL")
    roster_entries = filter_known_players(
        get_first_roster_entries(dated_matches, ["match_id", "kickoff"])
    ).select(*MATCH_PLAYER, "kickoff", "team_id")
    roster_entries = materialize(
        roster_entries.join(
            scores.select(*MATCH_PLAYER, "performance"), list(MATCH_PLAYER), "left"
        )
    )
    careers = (
        Sequences.of(roster_entries, ["player_id"], ["kickoff", "match_id"])
        .with_segments("spell_no", ["team_id"], "team_id != previous.team_id")
        .with_running(
            next_kickoff=RunningAggregate("nearest", "kickoff", looking="ahead")
        )
    )
    return careers.rows.groupBy(
        "player_id", F.expr("int(spell_no) AS spell_no"), "team_id"
    ).agg(
        F.expr("min(kickoff) AS valid_from"),
        F.expr(
            "IF(count(next_kickoff) = count(*), max(next_kickoff), NULL) AS valid_to"
        ),
        F.expr("count(*) AS matches_listed"),
        F.expr("count(performance) AS matches_played"),
        F.expr("avg(performance) AS mean_performance"),
    )


def _career_sequences(player_appearances: DataFrame) -> Sequences:
    """Order each player's appearances by kickoff and add ``earlier``, the number of prior appearances."""
    careers = Sequences.of(
        materialize(player_appearances), ["player_id"], ["kickoff", "match_id"]
    )
    return careers.with_running(earlier=RunningAggregate("sum", "1"))
