"""Jobs that turn stored predictions into the marketing master, the CRM exports and cross-sell offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.campaigns import CAMPAIGN_RULES, LIST_THRESHOLD
from tillroll.functions.rules import RuleSet
from tillroll.operators import bundles, marketing
from tillroll.operators.marketing import Playbook
from tillroll.operators.star_schema import filter_valid_sales
from tillroll.operators.value import executive_summary, clv_descending_order
from tillroll.plans import warehouse as layout
from tillroll.plans.warehouse import MARKETING_MASTER, PREDICTIONS, Warehouse
from tillroll.session import run_concurrently


def build_campaigns(
    warehouse: Warehouse,
    notes: DataFrame,
    rules: RuleSet = CAMPAIGN_RULES,
    list_threshold: float = LIST_THRESHOLD,
) -> DataFrame:
    """Write and export the marketing master, export the win-back list and report the executive summary."""
    predictions = warehouse.read(PREDICTIONS)
    master = warehouse.write(
        MARKETING_MASTER, marketing.marketing_master(predictions, notes, rules)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export("marketing_master", master),
        lambda: export_winback_list(warehouse, master, list_threshold),
        lambda: warehouse.report("executive_summary", executive_summary(master)),
    )
    return master


def export_winback_list(
    warehouse: Warehouse, master: DataFrame, threshold: float = LIST_THRESHOLD
) -> DataFrame:
    """Export the win-back list by descending CLV, report its size and return it with the ``position`` column."""
    winback_customers = marketing.winback_list(master, threshold)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export(
            "winback_list", winback_customers.drop("position"), clv_descending_order()
        ),
        lambda: warehouse.report(
            "winback_list_size", winback_customers.agg(F.count("*").alias("customers"))
        ),
    )
    return winback_customers


def preview_rules(warehouse: Warehouse, playbook: Playbook = Playbook()) -> DataFrame:
    """Write the assignments proposed by ``playbook`` and report audience changes, without modifying the master."""
    proposed = marketing.propose_assignments(warehouse.read(MARKETING_MASTER), playbook)
    proposed = warehouse.write(layout.PROPOSED_ASSIGNMENTS, proposed)
    warehouse.report("audience_changes", marketing.audience_changes(proposed))
    return proposed


def build_cross_sell(
    warehouse: Warehouse, offers_per_customer: int = bundles.OFFERS
) -> DataFrame:
    """Write and export product offers for the cross-sell audience, and report how many converted organically."""
    sales = filter_valid_sales(warehouse.read_facts())
    cutoff = warehouse.read(layout.CUTOFF).first().cutoff_date
    audience = bundles.select_cross_sell_audience(warehouse.read(layout.SEGMENTS))
    top_offers = bundles.cross_sell_offers(
        sales, cutoff, audience, warehouse.read(layout.PRODUCTS), offers_per_customer
    )
    offers = warehouse.write(layout.OFFERS, top_offers)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export("cross_sell_offers", offers),
        lambda: warehouse.report(
            "cross_sell_reach", bundles.summarize_offer_reach(audience, offers)
        ),
    )
    return offers
