from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.operators.exports import MALFORMED_OUTCOMES, parse
from holdfast.operators.transactions import clean
from holdfast.plans.ingest import (
    catch_up,
    import_lines,
    ingest,
    merge_deliveries,
    merge_inbox,
    summarize_sources,
)
from holdfast.queries.transactions_sql import MERGE_EXPORT_DELIVERIES
from holdfast.runtime import session_settings, create_small_table
from holdfast.sources.csv_files import read_records
from holdfast.sources.external import conform_to_schema, read_lines
from holdfast.sources.inbox import read_inbox, write_inbox
from holdfast.sources.tables import read_clean_lines, read_table
from tests.odd_tables import RECORDS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_delivery,
    make_invoice_lines,
    collect_rows,
    get_file_mtimes,
)


def make_record(customer_id):
    return f"1,A,mug,2,2022-05-01 10:00:00,3.50,{customer_id},Here"


def write_delivery(inbox_dir, delivered_at, content):
    partition_dir = inbox_dir / "file_name=week.csv" / f"delivered_at={delivered_at}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "week.csv").write_bytes(content.encode())


def test_parse_reports_first_failed_validation_per_record(spark):
    parsed_df = parse(make_delivery(spark, "a.csv", 1, [text for text, _ in RECORDS]))
    assert_rows(parsed_df.select("record_text", "outcome"), RECORDS)


def test_parse_unquotes_fields_without_trimming(spark):
    raw_records = [text for text, _ in RECORDS[1:4]] + ['9,A,"two\r\nlines",1,,1,5,']
    parsed_df = parse(make_delivery(spark, "a.csv", 1, raw_records))
    assert_rows(
        parsed_df.select(
            "invoice_no",
            "description",
            "quantity",
            "invoice_date",
            "unit_price",
            "customer_id",
            "country",
        ),
        [
            (
                "C2",
                'mug, 9" wide',
                -1,
                datetime(2022, 5, 1, 23, 59, 59),
                Decimal("3.50"),
                120,
                "Here",
            ),
            (None, None, None, None, Decimal("7.00"), 121, None),
            (
                " c3 ",
                "back\\slash",
                7,
                datetime(2024, 2, 29),
                Decimal("0.01"),
                122,
                " ",
            ),
            ("9", "two\r\nlines", 1, None, Decimal("1.00"), 5, None),
        ],
    )


def test_inbox_round_trip_preserves_records(spark, tmp_path):
    # Synthetic records covering encoding and escaping edge cases.
    raw_records = [
        "\ufeff1,first",
        '2,"two\r\nlines\n"',
        " 3 \\n",
        "",
        "",
        "4,\U0001f381",
        "\ufdd0\ufdd1\ufdd2%0A%25",
    ]
    records_df = make_delivery(spark, "a b=%.csv", 1, raw_records).unionByName(
        make_delivery(spark, "", 2, ["5"])
    )
    write_inbox(records_df, str(tmp_path / "inbox"))
    columns = ("file_name", "delivered_at", "record_text")
    assert_rows(
        read_inbox(spark, str(tmp_path / "inbox")).select(*columns),
        collect_rows(records_df.select(*columns)),
    )


def test_ingest_loads_latest_delivery_and_quarantines_idempotently(warehouse, tmp_path):
    raw_records = [text or "" for text, _ in RECORDS]
    for delivered_at, content in (
        ("2022-06-01", make_record(1)),
        ("2022-06-08", "\r\n".join(raw_records)),
    ):
        write_delivery(tmp_path / "inbox", delivered_at, content)
    warehouse.facts.replace_with_history(
        clean(make_invoice_lines(warehouse.spark, [("1", 2, "2022-01-01", 1, 1)]))
    )
    for _ in range(2):
        facts_df = ingest(str(tmp_path / "inbox"), warehouse.facts)
        assert_rows(
            facts_df.select("customer_id"),
            [(120,), (120,), (121,), (122,), (123,), (10**18 - 1,)],
        )
        malformed = [record for record in RECORDS if record[1] in MALFORMED_OUTCOMES]
        assert_rows(
            warehouse.facts.quarantine().select("record_text", "reason"), malformed
        )


def test_merge_replaces_only_older_deliveries_of_same_file(spark, warehouse):
    facts = warehouse.facts
    facts.replace_with_history(
        clean(make_invoice_lines(spark, [("1", 1, "2022-01-01", 1, 1)]))
    )
    history_mtimes = get_file_mtimes(facts.path)

    def merge_and_get_customer_ids(file_name, day, raw_records):
        merge_deliveries(make_delivery(spark, file_name, day, raw_records), facts)
        return sorted(
            customer_id
            for (customer_id,) in collect_rows(facts.read().select("customer_id"))
        )

    assert merge_and_get_customer_ids("a.csv", 2, [make_record(2), make_record(2)]) == [
        1,
        2,
        2,
    ]
    assert merge_and_get_customer_ids("b.csv", 1, [make_record(3)]) == [1, 2, 2, 3]
    assert merge_and_get_customer_ids("a.csv", 5, [None]) == [1, 3]
    merged_mtimes = get_file_mtimes(facts.path)
    assert merge_and_get_customer_ids("a.csv", 4, [make_record(4)]) == [1, 3]
    assert merge_and_get_customer_ids("b.csv", 1, [make_record(3)]) == [1, 3]
    assert get_file_mtimes(facts.path) == merged_mtimes
    assert history_mtimes.items() <= merged_mtimes.items()


def test_read_ignores_uncommitted_load(spark, warehouse):
    facts = warehouse.facts
    merge_deliveries(make_delivery(spark, "a.csv", 1, [make_record(1)]), facts)
    facts.read().write.parquet(
        f"{facts.path}/lines/load=unfinished", partitionBy="invoice_month"
    )
    assert facts.read().count() == 1
    merge_deliveries(make_delivery(spark, "b.csv", 2, [make_record(2)]), facts)
    assert_rows(facts.read().select("customer_id"), [(1,), (2,)])


def test_merge_result_is_independent_of_batching(spark, warehouse, odd_dir):
    warehouse.facts.replace_with_history(read_clean_lines(spark, odd_dir))
    catch_up(read_table(spark, odd_dir, "invoice_exports"), warehouse.facts, batches=1)
    assert_matches_sql(
        summarize_sources(warehouse.facts), MERGE_EXPORT_DELIVERIES, odd_dir
    )


def test_read_lines_normalizes_column_names_and_float_ids(spark, tmp_path):
    path = tmp_path / "lines.csv"
    header = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID,Till"
    path.write_text(f"{header}\nC5,-2,2011-03-04 08:26:00,2.5,17.0,east\n")
    cleaned_df = clean(read_lines(spark, str(path), "csv"))
    assert_rows(
        cleaned_df.select(
            "customer_id", "invoice_date", "return_revenue", "is_cancelled", "Till"
        ),
        [(17, datetime(2011, 3, 4, 8, 26), 5.0, True, "east")],
    )


def test_conform_to_schema_reports_missing_columns_and_rejects_invalid_values(spark):
    schema = "invoice_no string, quantity int, invoice_date string, price double, buyer string"
    raw_df = create_small_table(spark, [("1", 1, "2011-01-01", 1.0, "unknown")], schema)
    with pytest.raises(ValueError, match="unit_price, customer_id"):
        conform_to_schema(raw_df)
    with pytest.raises(PySparkException, match="unknown"):
        conform_to_schema(
            raw_df, {"unit_price": "price", "customer_id": "buyer"}
        ).collect()


def test_ingest_preserves_multiline_fields_with_malformed_lines_and_input_splits(
    spark, warehouse, tmp_path
):
    # Synthetic edge-case descriptions and truncated lines.
    descriptions = [
        "two\r\nlines",
        "\n\nblank\n",
        f'a "b"\n{make_record(9)}\nc',
        "\ufdd0\ufdd1\ufdd2 %0A\r",
        "plain",
    ]
    malformed = ['7,A,"cut off', '7,A,9" mug,1,,1,1,', 'rest",1']
    escaped = (text.replace('"', '""') for text in descriptions)
    records = [
        f'{malformed[i % 3]}\r\n1,A,"{text}",1,,1,{i},'
        for i, text in enumerate(escaped)
    ]
    write_delivery(tmp_path / "inbox", "2022-06-01", "\r\n".join(records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        facts_df = ingest(str(tmp_path / "inbox"), warehouse.facts)
    assert_rows(
        facts_df.select("customer_id", "description"), list(enumerate(descriptions))
    )
    assert_rows(
        warehouse.facts.quarantine().select("record_text"),
        list(zip(malformed + malformed[:2])),
    )


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    raw_records = [f"{number},plain" for number in range(400)]
    raw_records[200] = '200,"two\nlines"'
    (tmp_path / "sales.csv").write_text("\n".join(raw_records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_records(spark, str(tmp_path / "sales.csv"), 2)
        actual, partition_ids = zip(
            *records_df.select("record_text", F.spark_partition_id()).collect()
        )
    assert sorted(actual) == sorted(raw_records)
    assert max(map(partition_ids.count, set(partition_ids))) < len(raw_records) / 2


def test_closing_quote_does_not_start_new_multiline_record(spark, tmp_path):
    # Synthetic lines that could either open or close a quoted field.
    (tmp_path / "a.csv").write_text('"\n1\n"\n2\n"\n3\n"\n4\n"')
    (tmp_path / "b.csv").write_text('"\n5\n"')
    assert_rows(
        read_records(spark, str(tmp_path), 1),
        list(zip(['"\n1\n"', "2", '"\n3\n"', "4", '"', '"\n5\n"'])),
    )


@pytest.mark.parametrize("job", [ingest, merge_inbox])
def test_empty_redelivery_deletes_previously_loaded_rows(warehouse, tmp_path, job):
    for delivered_at, content in (
        ("2022-06-01", make_record(1)),
        ("2022-06-08 10%3A30%3A00", ""),
    ):
        write_delivery(tmp_path / "inbox", delivered_at, content)
        job(str(tmp_path / "inbox"), warehouse.facts)
        assert warehouse.facts.read().count() == bool(content)


def test_import_preserves_precision_and_is_atomic(warehouse, tmp_path):
    path = tmp_path / "sales.csv"

    def import_records(*records):
        path.write_text(
            "\ufeffBill,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
            + "\n".join(records)
        )
        return import_lines(
            str(path), warehouse.facts, "csv", {"invoice_no": "Bill"}, "M/d/yyyy H:mm"
        )

    # The second timestamp falls in a DST gap in the session time zone.
    facts_df = import_records(
        '" 1\n",0.25,12/1/2010 8:26,0.0039,17.0', ",2.9,9/29/2024 2:30,1,18"
    )
    assert_rows(
        facts_df.select(
            "invoice_no", "quantity", "invoice_date", "unit_price", "net_revenue"
        ),
        [
            (
                " 1\n",
                Decimal("0.2500"),
                datetime(2010, 12, 1, 8, 26),
                Decimal("0.003900"),
                0.000975,
            ),
            (
                None,
                Decimal("2.9000"),
                datetime(2024, 9, 29, 2, 30),
                Decimal("1.000000"),
                2.9,
            ),
        ],
    )
    for record, expected_error in (
        ("1,1,,0.00000001,17", "UnitPrice"),
        ("1,1,,1,17.5", "CustomerID"),
        ("1,1,2010-12-01,1,17", "2010-12-01"),
        ("1,1,,1", "5 fields"),
    ):
        with pytest.raises(PySparkException, match=expected_error):
            import_records(record)
    merge_deliveries(
        make_delivery(warehouse.spark, "a.csv", 1, [make_record(17)]), warehouse.facts
    )
    revenue_df = summarize_sources(warehouse.facts).select("source", "net_revenue")
    assert_rows(revenue_df, [("(history)", 2.900975), ("a.csv", 7.0)])
