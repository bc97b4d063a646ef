"""Test table loading, CSV round trips, and the versioned output store."""

from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coursecast import cli
from coursecast.session import get_work_folder
from coursecast.sources.csv_files import load_csv_table, write_csv
from coursecast.sources.schemas import (
    CATALOG_TABLES,
    TEACHERS,
    USERS,
    MissingColumnError,
    MissingTableError,
    Table,
)
from coursecast.sources.store import Store, publish
from coursecast.sources.tables import load_table, create_local_df
from coursecast.streaming.keyed import SNAPSHOT_INTERVAL, KeyedTable
from tests.comparison import assert_rows

NOTES_TABLE = Table("notes", {"first": "string", "id": "bigint", "last": "string"})

# Synthetic test data: characters that CSV writers and readers often handle inconsistently.
SPECIAL_CHARACTERS = ",\"'\\\n\r\t #;\x00\ufeff\xa0é😀a"


def test_missing_column_raises(spark, tmp_path):
    pq.write_table(pa.table({"user_id": [1], "age": [2]}), tmp_path / "users.parquet")
    (tmp_path / "users.csv").write_text("user_id,age\n1,2\n")
    for load in (load_table, load_csv_table):
        with pytest.raises(MissingColumnError, match="email, gender"):
            load(spark, str(tmp_path), USERS)


def test_columns_are_reordered_cast_and_pruned_to_schema(spark, tmp_path):
    data = {"email": ["e"], "extra": [0], "gender": ["g"], "user_id": [1]}
    data["age"] = pa.array([7], pa.int8())
    pq.write_table(pa.table(data), tmp_path / "users.parquet")
    (tmp_path / "users.csv").write_text(
        "email,extra,gender,user_id,age\r\ne,0,g,1,7\r\n"
    )
    for load in (load_table, load_csv_table):
        users_df = load(spark, str(tmp_path), USERS)
        assert users_df.dtypes == list(USERS.columns.items())
        assert_rows(users_df, [(1, 7, "g", "e")])


def test_nan_is_loaded_as_null(spark, odd_dir):
    unrated_df = load_table(spark, odd_dir, TEACHERS).filter("teacher_rating IS NULL")
    assert_rows(unrated_df.select("teacher_id"), [(4,), (5,)])


def test_malformed_csv_value_raises(spark, tmp_path):
    (tmp_path / "users.csv").write_text("user_id,age,gender,email\n1,old,g,e\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        load_csv_table(spark, str(tmp_path), USERS).collect()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = (
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=n)
    )
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)] + [
        (None, None, None)
    ]
    write_csv(create_local_df(spark, rows, NOTES_TABLE.ddl), f"{tmp_path}/notes")
    assert_rows(load_csv_table(spark, str(tmp_path), NOTES_TABLE), rows)


def test_csv_without_multiline_values_is_splittable(spark, odd_dir, tmp_path):
    for table in CATALOG_TABLES:
        write_csv(
            load_table(spark, odd_dir, table).coalesce(1),
            f"{tmp_path}/csv/{table.name}",
        )
    path_args = ["--input", f"{tmp_path}/csv", "--output", f"{tmp_path}/out"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        cli.main(["import-csv", *path_args, "--multi-line", "courses", "teachers"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for table in CATALOG_TABLES:
        imported_df = load_table(spark, f"{tmp_path}/out", table)
        assert_rows(imported_df, load_table(spark, odd_dir, table).replace("", None))
        assert (len(imported_df.inputFiles()) > 3) == (
            table.name == "course_transactions"
        )


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        store.read("numbers")
    publish(spark, store.folder, {"numbers": spark.range(1)})
    with pytest.raises(InterruptedError), store.new_version("a/b c-1") as draft:
        draft.write("numbers", spark.range(10, 11))
        raise InterruptedError
    assert_rows(store.read("numbers"), [(0,)])
    assert store.versions() == [(1, "run")]

    with store.new_version("a/b c-1") as draft:
        draft.write("numbers", spark.range(20, 21))
    assert store.versions() == [(1, "run"), (3, "a/b c-1")]
    assert_rows(store.read("numbers"), [(20,)])
    assert_rows(store.read_appended("numbers"), [(0,), (20,)])


def test_keyed_table_accumulates_sums_across_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = KeyedTable("sums", ("key",))
    expected = {}
    for step in range(SNAPSHOT_INTERVAL + 2):
        amounts = [("every", 1), (f"third {step % 3}", step), (f"once {step}", 5)]
        with store.new_version() as draft:
            written_df = table.add(
                draft, create_local_df(spark, amounts, "key string, amount bigint")
            )
        for key, amount in amounts:
            expected[key] = expected.get(key, 0) + amount
        assert written_df.count() == (len(expected) if step == SNAPSHOT_INTERVAL else 3)
        assert_rows(table.read(store), expected.items())


def test_work_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert get_work_folder(session).startswith(f"{tmp_path}/")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_work_folder(SimpleNamespace(sparkContext=context, conf={}))
