"""Scoring rules: formula weights and the two scoring profiles."""

from enum import StrEnum


class Profile(StrEnum):
    """The version of the scoring formulas to apply.

    ``INTENDED`` is the default. ``AS_WRITTEN`` preserves the quirks of the legacy formulas, so that
    scores published with them can be reproduced:

    * only the first tag of a duel determines its outcome;
    * a player needs a pass, a duel and a shot on target to be scored at all;
    * free kicks are excluded from the contribution, which is still divided by four;
    * fouls and own goals incur no deduction;
    * only a player's last substitution determines playing time, and minutes are not capped at 90.
    """

    INTENDED = "intended"
    AS_WRITTEN = "as_written"


# Weight of each action in its ratio, relative to a weight of 1 for a regular success.
KEY_PASS_WEIGHT = 2
NEUTRAL_DUEL_WEIGHT = 0.5
SAVED_SHOT_WEIGHT = 0.5

# Fraction of the contribution deducted per foul or own goal.
FOUL_PENALTY = 0.005
OWN_GOAL_PENALTY = 0.05

# Playing-time weights for players not involved in any substitution.
FULL_MATCH_WEIGHT = 1.05
UNUSED_SUBSTITUTE_WEIGHT = 0.0

MATCH_MINUTES = 90
LINEUP_SIZE = 11

# Number of decimal places in published ratios and contributions.
SCORE_DECIMALS = 5

# Duration of the arrival-time windows used to score a live feed.
BATCH_SECONDS = 2
