"""Customer value and retention analytics on Spark: from invoice lines to budgeted target lists."""

from holdfast.settings import Boosting, Campaign, Settings, Windows

__all__ = ["Boosting", "Campaign", "Settings", "Windows"]
