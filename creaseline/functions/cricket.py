"""Rules and metrics for T20 cricket."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from creaseline.functions.arithmetic import ratio

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10

# First over (zero-based) of the middle and death phases.
MIDDLE_OVERS_START = 6
DEATH_OVERS_START = 15

# Dismissal types credited to the bowler.
BOWLER_DISMISSALS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)


def phase(over: str) -> Column:
    """Return the innings phase for a zero-based over number."""
    return expr(
        f"CASE WHEN {over} < {MIDDLE_OVERS_START} THEN 'Powerplay' "
        f"WHEN {over} < {DEATH_OVERS_START} THEN 'Middle' WHEN {over} >= {DEATH_OVERS_START} THEN 'Death' END"
    )


def credited_to_bowler(dismissal_kind: str) -> Column:
    """Return whether a dismissal is credited to the bowler. Run-outs and retirements are not."""
    return expr(f"coalesce(lower({dismissal_kind}) IN {BOWLER_DISMISSALS}, false)")


def strike_rate(runs: str, balls: str) -> Column:
    """Return runs per 100 balls, rounded to two decimal places."""
    return ratio(f"100 * ({runs})", balls)


def run_rate(runs: str, balls: str) -> Column:
    """Return runs per over (a bowler's economy rate), rounded to two decimal places."""
    return ratio(f"{BALLS_PER_OVER} * ({runs})", balls)


def balls_to_overs(balls: str) -> Column:
    """Convert balls to decimal overs: 119 balls gives 19.8, not the scorecard notation 19.5."""
    return ratio(balls, str(BALLS_PER_OVER), places=1)
