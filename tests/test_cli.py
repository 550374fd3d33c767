from pathlib import Path

import pytest

from holdfast.cli import main


@pytest.fixture
def holdfast(warehouse, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test warehouse with small models and returns stdout."""
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "[windows]\nstep_days = 90\n[churn_boosting]\ntrees = 3\n[revenue_boosting]\ntrees = 3\n"
    )

    def run_cli(*args):
        main([*args, "--warehouse", warehouse.root, "--config", str(config_path)])
        return capsys.readouterr().out

    return run_cli


def test_builtin_query_writes_result_to_warehouse(holdfast, warehouse, tiny_dir):
    assert "raw_lines" in holdfast("query", "transaction_profile", tiny_dir)
    assert warehouse.read("results/transaction_profile").count() == 1
