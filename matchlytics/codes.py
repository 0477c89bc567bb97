"""Codes defined by the data provider: event types, outcome tags, periods and roles."""

from enum import IntEnum


class EventCode(IntEnum):
    """Values of ``event_code`` used in scoring."""

    DUEL = 1
    FOUL = 2
    FREE_KICK = 3
    PASS = 8
    SHOT = 10


class SubEventCode(IntEnum):
    """Values of ``sub_event_code`` that mark a free kick as an attempt on goal."""

    FREE_KICK_SHOT = 33
    PENALTY = 35


class Tag(IntEnum):
    """Outcome tags. For a shot, accurate means on target."""

    GOAL = 101
    OWN_GOAL = 102
    KEY_PASS = 302
    DUEL_LOST = 701
    DUEL_NEUTRAL = 702
    DUEL_WON = 703
    ACCURATE = 1801
    INACCURATE = 1802


# Sentinel player id for events with no identified player.
UNKNOWN_PLAYER = 0

# The match minute at which each period begins.
PERIOD_START_MINUTES = {"1H": 0, "2H": 45, "E1": 90, "E2": 105}

# Goalkeeper, defender, midfielder, forward.
ROLES = ("GK", "DF", "MD", "FW")
