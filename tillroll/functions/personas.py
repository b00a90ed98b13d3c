"""The nine customer personas, as a grid of recency score by frequency score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.rules import RuleSet

# Persona names as they appear in every table and export.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
NEW = "New Customers"
PROMISING = "Promising / Potential"
AT_RISK = "At Risk"
CANT_LOSE = "Can't Lose Them"
ABOUT_TO_SLEEP = "About to Sleep"
HIBERNATING = "Hibernating / Lost"
NEED_ATTENTION = "Others / Need Attention"

# Rows are r_score 1 to 5 and columns f_score 1 to 5. The monetary score is not used.
PERSONA_GRID = (
    (HIBERNATING, HIBERNATING, NEED_ATTENTION, CANT_LOSE, CANT_LOSE),
    (ABOUT_TO_SLEEP, ABOUT_TO_SLEEP, AT_RISK, AT_RISK, AT_RISK),
    (NEED_ATTENTION, PROMISING, LOYAL, LOYAL, LOYAL),
    (NEW, PROMISING, LOYAL, CHAMPIONS, CHAMPIONS),
    (NEW, PROMISING, LOYAL, CHAMPIONS, CHAMPIONS),
)
PERSONA_RULES = RuleSet(
    tuple(
        (f"r_score = {r_score} AND f_score = {f_score}", name)
        for r_score, row in enumerate(PERSONA_GRID, 1)
        for f_score, name in enumerate(row, 1)
    ),
    otherwise=NEED_ATTENTION,
)


def persona() -> Column:
    """Return the default persona for the row's ``r_score`` and ``f_score``."""
    return PERSONA_RULES.column()


def is_lapsing() -> Column:
    """Check whether the persona indicates a formerly frequent buyer with no recent purchases."""
    return F.col("persona").isin(AT_RISK, CANT_LOSE)
