"""Campaign assignment rules and win-back list eligibility."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import personas
from tillroll.functions.rules import RuleSet

# Campaign names as they appear in every table and export.
VIP = "VIP Loyalty Program"
CROSS_SELL = "Cross-Sell Drive"
ONBOARDING = "Onboarding Sequence"
WIN_BACK = "High-Value Win-Back"
RETENTION = "Standard Retention Push"
OUTREACH = "Executive Outreach"
SUPPRESS = "Suppress / Low-Cost Ads"

# Default sales team note for each campaign, used when marketing supplies no custom notes.
CAMPAIGNS = {
    VIP: "Preview new ranges; keep full prices.",
    CROSS_SELL: "Offer bundles that match earlier orders.",
    ONBOARDING: "Take a tenth off a second order placed in the next 30 days.",
    WIN_BACK: "Get in touch personally, with a short-lived code for a fifth off.",
    RETENTION: "Send the automatic reminder emails.",
    OUTREACH: "Ask what went wrong and make a tailored offer.",
    SUPPRESS: "Spend no advertising money.",
}

# Default campaign for each persona eligible for paid marketing.
CAMPAIGN_BY_PERSONA = {
    personas.CHAMPIONS: VIP,
    personas.LOYAL: CROSS_SELL,
    personas.PROMISING: CROSS_SELL,
    personas.NEW: ONBOARDING,
    personas.AT_RISK: RETENTION,
    personas.CANT_LOSE: OUTREACH,
}

# Predicted CLV a customer must exceed for the high-cost win-back offer and the CRM list, respectively.
CAMPAIGN_THRESHOLD = 500.0
LIST_THRESHOLD = 300.0


def build_campaign_rules(threshold: float = CAMPAIGN_THRESHOLD) -> RuleSet:
    """Map personas to default campaigns, upgrading at-risk customers with predicted CLV above ``threshold``."""
    predicates = {
        name: "persona = '{}'".format(name.replace("'", r"\'"))
        for name in CAMPAIGN_BY_PERSONA
    }
    winback_rule = (
        f"{predicates[personas.AT_RISK]} AND predicted_clv > double('{float(threshold)}')",
        WIN_BACK,
    )
    return RuleSet(
        (
            winback_rule,
            *(
                (predicates[name], default)
                for name, default in CAMPAIGN_BY_PERSONA.items()
            ),
        ),
        SUPPRESS,
    )


CAMPAIGN_RULES = build_campaign_rules()


def campaign(threshold: float = CAMPAIGN_THRESHOLD) -> Column:
    """Return the row's campaign according to :func:`build_campaign_rules`."""
    return build_campaign_rules(threshold).column()


def on_winback_list(threshold: float = LIST_THRESHOLD) -> Column:
    """Flag lapsing customers with predicted CLV above ``threshold``. A null CLV yields false, not null."""
    return F.coalesce(
        personas.is_lapsing() & (F.col("predicted_clv") > threshold), F.lit(False)
    )
