"""Jobs that select a campaign's targets and save the target list with its economics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import targeting
from holdfast.settings import Campaign
from holdfast.sources.warehouse import Warehouse


def plan_campaign_by_value(
    scores: DataFrame, warehouse: Warehouse, campaign: Campaign, ranked_by: str
) -> DataFrame:
    """Save and return the top customers by ``ranked_by`` within budget. Writes the 'targets' report."""
    selected = targeting.select_targets(scores, campaign, ranked_by).select(
        *targeting.LIST_COLUMNS
    )
    targets = warehouse.replace("targets", selected)
    warehouse.report(
        "targets",
        ranked_by=ranked_by,
        **targeting.list_economics(targets, campaign).first().asDict(),
    )
    return targets


def plan_blended_campaign(
    scores: DataFrame, warehouse: Warehouse, campaign: Campaign
) -> DataFrame:
    """Save both target lists and return the blended one. Reports its economics and overlap as 'blended_targets'."""
    targets = warehouse.replace(
        "target_lists", targeting.target_lists(scores, campaign)
    )
    is_blended = F.col("strategy") == targeting.BLENDED
    warehouse.report(
        "blended_targets",
        **targeting.compare_lists(targets, campaign)
        .filter(is_blended)
        .first()
        .asDict(),
    )
    return targets.filter(is_blended).select(
        *targeting.LIST_COLUMNS, *targeting.BLEND_COLUMNS
    )
