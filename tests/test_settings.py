from math import nan
from pathlib import Path

import pytest

from holdfast import Boosting, Campaign, Settings, Windows


def test_example_config_matches_defaults():
    assert Settings.from_file(Path(__file__).parents[1] / "settings.toml") == Settings()


def test_config_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "rolling = false\n[windows]\ngap_days = 0\n[revenue_boosting]\ntrees = 7\n"
    )
    settings = Settings.from_file(path)
    assert (settings.rolling, settings.windows) == (False, Windows(gap_days=0))
    assert (
        settings.revenue_boosting.trees,
        settings.revenue_boosting.learning_rate,
    ) == (7, 0.08)


def test_rejects_unknown_setting(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[campaign]\nbudget = 5\n")
    with pytest.raises(ValueError, match="unknown settings: budget"):
        Settings.from_file(path)


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (Campaign, "cost_per_customer", 0),
        (Campaign, "budget_eur", -1),
        (Campaign, "max_customers", 0),
        (Campaign, "save_rate", 1.5),
        (Campaign, "save_rate", nan),
        (Campaign, "w_loss", -0.1),
        (Windows, "observation_days", 0),
        (Windows, "gap_days", -1),
        (Windows, "step_days", 0),
        (Boosting, "learning_rate", 0),
        (Settings, "train_share", 1),
    ],
)
def test_invalid_value_raises_error_with_setting_name(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})


@pytest.mark.parametrize(
    ("budget", "cost", "capacity", "reach"),
    [(500, 0.1, 10**6, 5000), (500, 1, 40, 40), (25, 10, 5, 2), (0, 1, 5, 0)],
)
def test_reach_uses_exact_division_and_respects_capacity(budget, cost, capacity, reach):
    assert Campaign(budget, cost, capacity).reach == reach
