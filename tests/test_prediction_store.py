from datetime import date

import pytest
from pyspark.errors import PySparkException
from holdfast.queries.predictions_sql import PREDICTION_STORE
from tests.support import assert_rows, with_failing_column, make_scores, get_file_mtimes

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def read_latest_view(store):
    return store.spark.newSession().sql(
        f"SELECT cutoff_date, customer_id FROM parquet.`{store.latest_path}`"
    )


def test_backfill_overwrites_cutoff_partition_without_changing_latest_view(
    spark, warehouse
):
    store = warehouse.predictions
    assert store.latest().isEmpty()
    store.publish(make_scores(spark, [(1, 0.5, 0.5, 10), (2, 0.5, 0.5, 10)], MAY))
    store.publish(make_scores(spark, [(3, 0.5, 0.5, 10)], JUNE))
    june_mtimes = get_file_mtimes(f"{store.path}/cutoff_date={JUNE}")
    store.publish(make_scores(spark, [(4, 0.5, 0.5, 10)], MAY))
    assert_rows(
        store.read().select("cutoff_date", "customer_id"), [(MAY, 4), (JUNE, 3)]
    )
    assert_rows(read_latest_view(store), [(JUNE, 3)])
    assert get_file_mtimes(f"{store.path}/cutoff_date={JUNE}") == june_mtimes


def test_latest_view_updates_only_on_successful_publish(spark, warehouse):
    store = warehouse.predictions
    for customer_id in (1, 2):
        store.publish(make_scores(spark, [(customer_id, 0.5, 0.5, 10)], JUNE))
    with pytest.raises(PySparkException, match="broken"):
        store.publish(with_failing_column(store.read(), "customer_id"))
    assert_rows(read_latest_view(store), [(JUNE, 2)])
    assert store.read().count() == 1
