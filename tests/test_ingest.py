"""Tests for raw JSON and CSV ingestion. All records and malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopweave.plans.customer.web import flat_transactions
from shopweave.plans.ingest import json_feeds, json_inference, warehouse
from shopweave.plans.ingest.queries import NEW_WEB_FIELDS, json_inferred_flatten
from shopweave.plans.ingest.schema_evolution import NewField, append_with_new_fields
from shopweave.plans.retail.extracts import combine_as_csv
from shopweave.schemas import PAYLOAD, TEXT, WEB_RECORD, SchemaMismatch
from shopweave.sinks import catalog
from shopweave.sources import payloads, retail_csv
from shopweave.sources.csv_headers import read_by_header
from shopweave.sources.json_records import accepted_records, parse_units
from shopweave.sources.tables import web_payloads
from tests.comparison import assert_matches_sql, list_data_files, collect_sorted_rows
from tests.records import create_df, create_retail_df, retail_line, web, web_record

VALIDATION_CASES = {
    "{}": None,
    " [ ] ": None,
    '{"name": "a", "name": "b", "unknown": {"x": [1]}}': None,
    '{"name": "true", "region": "{\\"a\\": 1}", "contact": {"address": {"zip": 12}}}': None,
    '[{"transactions": [null, {"amount": 3}]}, {"preferences": {"channels": [null, 5]}}]': None,
    '{"name": "cut': "not_json",
    '{"name": "a"} and more': "not_json",
    '{"name": "a"}]]}': "not_json",
    '[{"name": "a"}], []': "not_json",
    '{"name": "tab\tinside"}': "not_json",
    '{"transactions": [{"amount": NaN}]}': "not_json",
    '{"name": "a",}': "not_json",
    "1, 2": "not_json",
    "null": "not_record",
    '""': "not_record",
    '[{"name": true}, 1]': "not_record",
    '{"name": true}': "wrong_type",
    '{"name": []}': "wrong_type",
    '{"contact": ""}': "wrong_type",
    '{"transactions": [{"amount": "NaN"}]}': "wrong_type",
    '{"transactions": [[]]}': "wrong_type",
    '[{}, {"preferences": {"newsletter": "true"}}]': "wrong_type",
}


def generate_fuzz_strings(alphabet, count):
    rng = random.Random(11)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(count)]


def test_parse_units_reports_first_applicable_rejection_reason(spark):
    raw_df = create_df(
        spark,
        "text string, raw_text string",
        [(text, text) for text in VALIDATION_CASES],
    )
    assert (
        dict(parse_units(raw_df, WEB_RECORD).select("text", "reason").collect())
        == VALIDATION_CASES
    )


def test_landing_preserves_bodies_and_overwrites_previous_load(spark, space, awkward):
    payloads_df = web_payloads(spark, awkward)
    payloads.land_payloads(
        create_df(spark, PAYLOAD, [(-1, None, 200, "stale")]), space.folder
    )
    payloads.land_payloads(payloads_df, space.folder)
    landed_rows = collect_sorted_rows(
        payloads.read_landed(spark, space.folder), "delivery.*", "body"
    )
    assert landed_rows == collect_sorted_rows(
        payloads.successful_calls(payloads_df), "pulled_at", "payload_id", "body"
    )


def test_large_payload_is_landed_and_parsed_without_truncation(spark, space):
    record_json = '{"name": "' + "x" * 1000 + '"}'
    body = F.concat(
        F.lit("["), F.repeat(F.lit(record_json + ","), 24_999), F.lit(record_json + "]")
    )
    payload_df = create_df(spark, PAYLOAD, [(1, None, 200, None)]).withColumn(
        "body", body
    )
    records_df = json_feeds.land_web(payload_df, space.path("landing"), space.folder)
    assert records_df.count() == 25_000


def test_web_ingest_quarantines_failed_requests_and_rejected_records(
    spark, space, awkward
):
    quarantine_path = space.path("quarantine/web")
    json_feeds.land_web(
        web_payloads(spark, awkward), space.path("landing"), space.folder
    )
    expected_sql = """SELECT source_id AS payload_id, unit_no, reason, raw_text
                  FROM {{json_rejects}} WHERE source = 'web'"""
    assert_matches_sql(spark.read.parquet(quarantine_path), expected_sql, awkward)


def test_fetch_payloads_records_responses_and_failures(spark, tmp_path):
    (tmp_path / "answer.json").write_text('{"name": "Zoë"}', encoding="utf-8")
    urls = [(tmp_path / name).as_uri() for name in ("answer.json", "absent.json")]
    fetched_df = payloads.fetch_payloads(
        create_df(spark, "payload_id long, url string", enumerate(urls))
    )
    assert collect_sorted_rows(fetched_df.drop("pulled_at")) == [
        (0, 200, '{"name": "Zoë"}'),
        (1, None, None),
    ]


def test_split_lines_round_trips_csv_writer_output(spark):
    texts = generate_fuzz_strings("a\", \\#\té'", 8 * 2000)
    records = [texts[i : i + 8] for i in range(0, len(texts), 8)]
    lines = []
    for line_number, values in enumerate(records):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if line_number < 1000 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        lines.append((line_number, buffer.getvalue()))
    split_df = retail_csv.split_lines(
        create_df(spark, "number int, line_text string", lines)
    )
    actual = [fields for _, fields in collect_sorted_rows(split_df, "number", "fields")]
    assert [[value or "" for value in fields] for fields in actual] == records


def test_combined_csv_round_trips_special_characters(spark, space):
    texts = generate_fuzz_strings('a", \\#\t\n\ré\ufeff', 3000)
    raw_df = create_retail_df(
        spark, *(retail_line(text, description=text, country=text) for text in texts)
    )
    actual = collect_sorted_rows(
        combine_as_csv(raw_df, space.folder), "invoice", "description", "country"
    )
    assert actual == [(text or None,) * 3 for text in sorted(texts)]


def parse_untyped_json(spark, *texts):
    return json_inference.parse_variant_records(
        create_df(spark, "id int, raw_text string", enumerate(texts))
    )


def collect_non_null_values(flattened_df):
    """Return each row's non-null values, grouped by its source path (`row_of`)."""
    rows_by_path = defaultdict(list)
    for row in collect_sorted_rows(flattened_df):
        values = {
            name: value
            for name, value in zip(flattened_df.columns, row)
            if value is not None
        }
        rows_by_path[values.pop("row_of")].append(values)
    return rows_by_path


def test_inference_preserves_conflicting_fields_and_explodes_arrays_separately(spark):
    records_df = parse_untyped_json(
        spark,
        '{"a": {"b": 1}, "a.b": true, "xs": [{"n": 1.5, "ys": [7, 8]}, {"n": 2}], "zs": ["z"]}',
        '{"a": "text", "ID": 5, "xs": []}',
        "not json",
    )
    flattened_df = json_inference.flatten_inferred(records_df.drop("element_no"))
    assert collect_non_null_values(flattened_df) == {
        "record": [dict(id=0, a_b=1, a_b_2=True), dict(id=1, id_2=5, a="text")],
        "record.xs[]": [
            dict(id=0, xs_position=0, xs_n=1.5),
            dict(id=0, xs_position=1, xs_n=2.0),
        ],
        "record.xs[].ys[]": [
            dict(id=0, xs_position=0, xs_ys_position=0, xs_ys=7),
            dict(id=0, xs_position=0, xs_ys_position=1, xs_ys=8),
        ],
        "record.zs[]": [dict(id=0, zs_position=0, zs="z")],
    }
    dtypes = dict(flattened_df.dtypes)
    assert [dtypes[name] for name in ("a_b", "a_b_2", "xs_n")] == [
        "bigint",
        "boolean",
        "double",
    ]


def test_inference_preserves_empty_fields_and_large_integers(spark):
    records_df = parse_untyped_json(
        spark, f'{{"none": null, "list": [], "wide": {10**22 + 1}}}', '{"wide": 1}'
    )
    flattened_df = json_inference.flatten_inferred(records_df)
    assert collect_sorted_rows(flattened_df, "none", "list", "wide") == [
        (None, None, 1),
        (None, None, 10**22 + 1),
    ]


def test_inference_explodes_dynamic_keys_into_rows(spark):
    wide_record = {"name": "a", **{f"k{i}": {"n": i} for i in range(12_000)}}
    records_df = parse_untyped_json(
        spark, json.dumps(wide_record), *['{"name": "b"}'] * 99
    )
    rows_by_path = collect_non_null_values(
        json_inference.flatten_inferred(records_df.drop("element_no", "id"))
    )
    assert rows_by_path["record"] == [{"name": "a"}] + [{"name": "b"}] * 99
    dynamic_fields = {
        row["key"]: json.loads(row["value"]) for row in rows_by_path["record{}"]
    }
    assert {"name": "a"} | dynamic_fields == wide_record


def test_decimal_in_string_field_is_cast_without_scientific_notation(spark):
    numbers = ["12345678.5", "0.0001", "-0.00000025", "7.25", '"1.0E-4"']
    texts = (
        f'{{"name": {text}, "transactions": [{{"amount": 0.1}}]}}' for text in numbers
    )
    raw_df = create_df(spark, "id int, raw_text string", enumerate(texts))
    records_df = accepted_records(parse_units(raw_df, WEB_RECORD))
    assert collect_sorted_rows(records_df, "id", "name", "transactions.amount") == [
        (n, text.strip('"'), [0.1]) for n, text in enumerate(numbers)
    ]


def test_schema_evolution_adds_fields_once_without_rejecting_records(spark, space):
    table = space.table("staged")
    old_files = catalog.replace_table(
        flat_transactions(web(spark, web_record(1, "a"))), table
    )
    old_files = set(old_files.inputFiles())
    body = """{"customer_id": "b", "referral": {"source": 7, "level": 1, "level": 2}}
        {"customer_id": "c", "referral": {"source": true, "level": "2"}, "transactions": [null]}
        {"customer_id": "d", "referral": [], "transactions": [{"coupon": "X", "Coupon": "Y"}]}"""
    payloads_df = create_df(spark, PAYLOAD, [(1, None, 200, body)])
    append_with_new_fields(payloads_df.limit(0), table, NEW_WEB_FIELDS)
    result_df = append_with_new_fields(payloads_df, table, NEW_WEB_FIELDS)
    assert collect_sorted_rows(result_df, "customer_id", *result_df.columns[14:]) == [
        ("a", None, None, None),
        ("b", "7", 2, None),
        ("c", None, None, None),
        ("d", None, None, "X"),
    ]
    assert old_files < set(result_df.inputFiles())
    with pytest.raises(SchemaMismatch, match="referral_level"):
        append_with_new_fields(
            payloads_df, table, [NewField("referral.level", "referral_level", TEXT)]
        )


def test_csv_columns_are_matched_by_header(spark, space, tmp_path):
    header = 'Note,"COUNTRY",Customer ID,Price,InvoiceDate,Quantity,Description,StockCode,Invoice'
    lines = [
        header,
        'x,Home,7,1.5,,2,"a, ""b""",P,1',
        header,
        "x,Home,7,1.5,,2,a,P,1,extra",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    result_df = read_by_header(spark, str(tmp_path), space.folder)
    assert collect_sorted_rows(
        result_df, "invoice", "description", "price", "unknown_columns", "broken_text"
    ) == [
        (None, None, None, "Note", lines[-1]),
        ("1", 'a, "b"', 1.5, "Note", None),
    ]
    (tmp_path / "b.csv").write_text(header.replace("Price", "invoice"))
    with pytest.raises(
        SchemaMismatch, match="b.csv lacks or repeats the column Invoice,Price"
    ):
        read_by_header(spark, str(tmp_path), space.folder)


def test_inferred_staging_contains_each_array_element_of_both_feeds_once(spark, folder):
    flattened_df = json_inferred_flatten(spark, folder)
    for source, path, column in [
        ("engagement", "sessions[].pages_viewed[]", "sessions_pages_viewed"),
        ("web", "transactions[].txn_id", "transactions_txn_id"),
        ("web", "preferences.channels[]", "preferences_channels"),
    ]:
        expected_sql = (
            f"SELECT source_id, atom ->> '$' AS {column} FROM {{{{json_values}}}}"
        )
        expected_sql += (
            f" WHERE source = '{source}' AND path = '{path}' AND {column} NOT NULL"
        )
        values_df = (
            flattened_df.filter(F.col("source") == source)
            .select("source_id", column)
            .dropna()
        )
        assert_matches_sql(values_df, expected_sql, folder)


def test_warehouse_setup_is_idempotent(spark, space, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"customer_id": "ann", "sessions": [{}, {}]}\n'
    )
    warehouse.set_up_warehouse(spark, str(tmp_path), str(tmp_path), space.database)
    curated_table = catalog.qualified(space.database, "customer_360_curated")
    spark.sql(
        f"INSERT INTO {curated_table} (customer_id, region) VALUES ('ann', 'EAST')"
    )
    files_before = list_data_files(spark, space.folder)

    warehouse.set_up_warehouse(
        spark, space.path("other"), space.path("other"), space.database
    )
    inventory_df = warehouse.table_inventory(spark, space.database)
    assert collect_sorted_rows(inventory_df, "row_count", "element_count") == [
        (1, 0),
        (1, 0),
        (1, 2),
    ]
    assert list_data_files(spark, space.folder) == files_before
