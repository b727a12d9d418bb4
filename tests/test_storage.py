"""Tests for reading and writing file formats, versioned outputs and keyed tables."""

import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from samefolk.operators.frames import create_literal_df
from samefolk.session import (
    background,
    checkpoint,
    configured,
    checkpoint_and_count,
    get_shared_folder,
)
from samefolk.sources import schemas
from samefolk.sources.formats import read_csv, read_lines, with_file_position, write_csv
from samefolk.sources.inputs import DataFolder
from samefolk.sources.keyed_table import KeyedTable
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.versions import get_current_version
from tests.support import collect_sorted_rows, write_tables

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "\r",
]
EDGE_CASE_TEXTS += ["#note", "00417", "null", "Renée ミラ 🙂", "\t", "x" * 5_000]

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_literal_df(spark, rows, "a STRING, no STRING, b STRING")
    write_csv(df, str(tmp_path / "rows.csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "rows.csv"))
    ) == collect_sorted_rows(df)


def test_single_line_csv_records_are_read_in_splits_without_shuffle(
    spark, tmp_path, capsys
):
    texts = [text for text in EDGE_CASE_TEXTS if not {"\r", "\n"} & set(text or "")]
    df = create_literal_df(
        spark, [(text, "-", text) for text in texts], "a STRING, dash STRING, b STRING"
    )
    write_csv(df.coalesce(1), str(tmp_path / "rows.csv"))
    with configured(spark, SMALL_SPLITS):
        loaded_df = read_csv(spark, str(tmp_path / "rows.csv"))
        loaded_df.explain()
        assert (
            loaded_df.rdd.getNumPartitions() > 5
            and "Exchange" not in capsys.readouterr().out
        )
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


def test_csv_values_may_span_lines_and_splits(spark, tmp_path):
    # Synthetic fields with unescaped quotes, and with embedded lines that look like records.
    fields = [
        "plain",
        '5" disk',
        '""',
        '"a,b"',
        '"\n"',
        '"\r"',
        '"x\r\n\r\ny"',
        '"1,2,3\n4,5,6\n"',
        '"""\n"",""\n,"',
    ]
    rng, expected = random.Random(5), []
    for name, line_sep in {"a.csv": "\n", "b.csv": "\r\n", "c.csv": "\r"}.items():
        records = [
            ",".join(rng.choices(fields, k=3)) + line_sep * rng.choice([1, 1, 2])
            for _ in range(200)
        ]
        records.insert(100, 'long,"' + "no,quote,here\n" * 300 + f'",value{line_sep}')
        content = "".join(records).removesuffix(line_sep)
        (tmp_path / name).write_text(f"a,b,c{line_sep}{content}", newline="")
        expected += filter(None, csv.reader(io.StringIO(content, newline="")))
    with configured(spark, SMALL_SPLITS):
        numbered = with_file_position(
            read_csv(spark, str(tmp_path), with_place=True), "position"
        )
    assert collect_sorted_rows(numbered.select("position", *"abc")) == [
        (i, *record) for i, record in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b\n1,"2\n3,4\n', "second.csv ends inside"),
        ("b,a\n1,2\n", "different headers"),
    ],
)
def test_read_csv_rejects_unclosed_quotes_and_mismatched_headers(
    spark, tmp_path, content, complaint
):
    (tmp_path / "first.csv").write_text('a,b\n"two\nlines",1\n')
    (tmp_path / "second.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))


def test_empty_csv_preserves_header(spark, tmp_path):
    write_csv(
        create_literal_df(spark, [], "a STRING, b STRING"), str(tmp_path / "rows.csv")
    )
    assert read_csv(spark, str(tmp_path / "rows.csv")).columns == ["a", "b"]


def test_customer_csv_is_cast_to_schema_with_ids_in_file_order(spark, tmp_path):
    (tmp_path / "shop_customers.csv").write_text(
        "zipcode,name,email,phone,address,true_customer_id,total_spent,unknown\r\n"
        '00417,Zoe,,0123,"1 Oak St,\nrear",C1,10.5,x\r\n'
        "01200,Ann,,+1,,,,y\r\n",
        newline="",
    )
    shop = DataFolder(spark, str(tmp_path)).read(schemas.SHOP_CUSTOMERS)
    assert shop.columns == list(schemas.SHOP_CUSTOMERS.columns)
    assert collect_sorted_rows(
        shop.select(
            "unique_id",
            "name",
            "phone",
            "address",
            "zipcode",
            "total_spent",
            "order_count",
        )
    ) == [
        ("SHOP_0", "Zoe", "0123", "1 Oak St,\nrear", "00417", Decimal("10.50"), None),
        ("SHOP_1", "Ann", "+1", None, "01200", None, None),
    ]


def test_invalid_csv_number_error_includes_file_and_column(spark, tmp_path):
    header = "unique_id,zipcode,name,email,phone,address,true_customer_id,order_count,total_spent"
    (tmp_path / "shop_customers.csv").write_text(
        f'{header}\nSHOP_0,,Zoe,,,,,"",$12.00\n'
    )
    shop = DataFolder(spark, str(tmp_path)).read(schemas.SHOP_CUSTOMERS)
    assert collect_sorted_rows(shop.select("name", "order_count")) == [("Zoe", None)]
    with pytest.raises(
        Exception,
        match=r"Column total_spent of .*shop_customers.csv must be .*, but holds: \$12.00",
    ):
        shop.collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ground_truth"):
        DataFolder(spark, str(tmp_path)).read(schemas.GROUND_TRUTH)


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {i}" if i % 7 else "" for i in range(900)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with configured(spark, SMALL_SPLITS):
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert lines == [
        (name, i, line) for name, texts in files.items() for i, line in enumerate(texts)
    ]


def test_interrupted_run_keeps_previous_version_current(spark, output_dir):
    folder = OutputFolder(spark, output_dir, "job")

    def create_lines_df(text: str):
        return create_literal_df(spark, [("a.csv", 0, text)], schemas.EXPORT_LINES.ddl)

    def read_published_lines() -> list[tuple]:
        return collect_sorted_rows(
            DataFolder(spark, folder.path)
            .read(schemas.EXPORT_LINES)
            .select("line_text")
        )

    with folder.publish() as output:
        output.table("export_lines", create_lines_df("first"))
    with pytest.raises(KeyboardInterrupt), folder.publish() as output:
        output.table("export_lines", create_lines_df("stopped"))
        raise KeyboardInterrupt
    assert read_published_lines() == [("first",)]
    with folder.publish() as output:
        output.table("export_lines", create_lines_df("second"))
    assert read_published_lines() == [("second",)]


def test_run_is_not_published_if_concurrent_write_fails(spark, output_dir):
    folder = OutputFolder(spark, output_dir, "job")
    with pytest.raises(Exception, match="lost"), folder.publish() as output:
        output.table(
            "failing",
            spark.range(4).selectExpr("IF(id = 3, raise_error('lost'), id) AS id"),
        )
        output.table("working", spark.range(4))
    assert get_current_version(spark, folder.path) is None


def test_background_actions_inherit_caller_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        with background(spark) as submit:
            assert "nightly" in submit(sc.getJobTags).result()
    finally:
        sc.removeJobTag("nightly")


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    expected = {}
    merges = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None}, [1, 9]),
        ({1: "back"}, [1]),
        ({}, [3, 3]),
        ({4: "d"}, []),
    ]
    for upserts, deletes in [*merges, merges[-1]]:
        table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=3)
        table.merge(
            create_literal_df(spark, upserts.items(), "key INT, value STRING"),
            deletes=create_literal_df(spark, [(key,) for key in deletes], "key INT"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*/snapshot"))) == 2


def test_small_merges_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=3)
    table.merge(spark.range(1_000).selectExpr("id", "0 AS value"))
    expected = dict.fromkeys(range(1_000), 0)
    for i in range(1, 7):
        table.merge(
            spark.range(i % 3, i % 3 + 1).selectExpr("id", f"{i} AS value"),
            deletes=spark.range(i, i + 1),
        )
        expected.pop(i)
        expected[i % 3] = i
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert (
        len(list(tmp_path.glob("*/snapshot"))) == 1
        and len(list(tmp_path.glob("*/since-*"))) == 2
    )


@pytest.mark.parametrize("expected_rows", [1, 2_000_000])
def test_snapshot_with_size_hint_is_computed_once_and_fully_written(
    spark, tmp_path, expected_rows
):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("BOOLEAN")
    def count_evaluation(_):
        evaluation_count.add(1)
        return True

    table = KeyedTable(spark, str(tmp_path), ["id"], found_by=["id"])
    table.merge(
        spark.range(50).filter(count_evaluation("id")), expected_rows=expected_rows
    )
    assert evaluation_count.value == 50
    assert collect_sorted_rows(table.rows_for(spark.range(60))) == collect_sorted_rows(
        spark.range(50)
    )


def test_index_is_rebuilt_only_when_source_files_change(spark, tmp_path, output_dir):
    def look_up(*labels: str) -> list[tuple]:
        data = DataFolder(spark, str(tmp_path))
        keys_df = create_literal_df(spark, zip(labels), "true_customer_id STRING")
        df = data.read(schemas.GROUND_TRUTH).select(keys_df.columns)
        fingerprint = data.stamp(schemas.GROUND_TRUTH)
        return collect_sorted_rows(
            OutputFolder(spark, output_dir, "job").index(
                "truth", df, *df.columns, stamp=fingerprint
            )(keys_df)
        )

    write_tables(tmp_path, ground_truth=[])
    assert look_up("a") == []
    write_tables(
        tmp_path, ground_truth=[{"true_customer_id": label} for label in "aab"]
    )
    assert look_up("a", "a", "c") == [("a",), ("a",)] and look_up() == []
    assert len(list(tmp_path.glob("output/job/truth-*/v*"))) == 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(spark.range(4).selectExpr("id", "'old' AS value"))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            spark.range(4).selectExpr(
                "id", "IF(id = 3, raise_error('lost'), 'new') AS value"
            )
        )
    table.merge(spark.range(1).selectExpr("id", "'newer' AS value"))
    assert collect_sorted_rows(table.read()) == [
        (0, "newer"),
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir and OutputFolder(
        spark, None, "job"
    ).path.startswith(checkpoint_dir)
    assert (
        checkpoint(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_size_estimate_does_not_grow_across_iterations(spark, capsys):
    df = spark.range(100)
    for _ in range(3):
        df, row_count = checkpoint_and_count(df.join(df.selectExpr("id AS id"), "id"))
    df.explain("cost")
    assert row_count == 100 and " B, rowCount=100)" in capsys.readouterr().out
