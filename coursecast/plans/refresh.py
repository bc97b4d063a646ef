"""Incremental refresh of the stored catalog and purchase log from uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from coursecast.operators import catalog, categories, deliveries, sales
from coursecast.operators.joins import lookup_join
from coursecast.operators.sizing import stage
from coursecast.plans.inputs import load_workbooks
from coursecast.sources import workbooks
from coursecast.sources.schemas import (
    CATALOG_TABLES,
    COURSES,
    TEACHERS,
    TRANSACTIONS,
    USERS,
)
from coursecast.sources.store import DraftVersion, Store, open_output_store, publish
from coursecast.sources.tables import load_named_tables, create_local_df

# Each run rewrites these single-key tables and appends to the purchase log and load report.
UPSERT_KEYS = {
    USERS.name: "user_id",
    TEACHERS.name: "teacher_id",
    COURSES.name: "course_id",
}
PURCHASE_LOG = "purchase_log"
LOAD_REPORT = "load_report"
LOAD_REPORT_SCHEMA = "workbook_id bigint, sheet_name string, status string, row_count bigint, missing_cells bigint"


def refresh_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks_dir: str | None = None,
) -> DataFrame:
    """Merge workbooks into the stored tables, then rebuild the course summary and benchmarks.

    The first run initializes the store from `data_dir`. Workbooks are read from `workbooks_dir`,
    which defaults to `data_dir`. Users, teachers and courses are upserted, keeping the latest
    row per key; transactions are appended. Each run commits all tables atomically and skips
    workbooks that were already processed. Returns each course's sales and the number of its
    enrollments that came from workbooks.
    """
    store = open_output_store(spark, output_dir)
    if not store.versions():
        _initialize_store(store, data_dir)
    processed_df = store.read_appended(LOAD_REPORT).filter("sheet_name = 'Courses'")
    files_df = load_workbooks(spark, workbooks_dir or data_dir)
    status_df = lookup_join(
        files_df,
        processed_df[["workbook_id", "status"]],
        "workbook_id",
        key_source=files_df,
    )
    with store.new_version() as draft:
        tables = _apply_workbooks(draft, status_df.filter("status IS NULL"))
        purchase_log = store.read_appended(PURCHASE_LOG).unionByName(
            tables[PURCHASE_LOG]
        )
        summary = catalog.course_summary(
            tables[COURSES.name].select(*COURSES.columns),
            purchase_log,
            tables[TEACHERS.name].select(*TEACHERS.columns),
        )
        summary = draft.write("course_summary", summary)
        benchmarks = draft.write(
            "category_benchmarks", categories.category_benchmarks(summary)
        )

    workbook_sales = sales.course_sales(purchase_log.filter("workbook_id IS NOT NULL"))
    workbook_sales = workbook_sales.selectExpr("course_id", "enrollment_count AS added")
    summary_with_benchmarks = categories.with_category_benchmarks(summary, benchmarks)
    return summary_with_benchmarks.join(workbook_sales, "course_id", "left").select(
        "course_id",
        "course_category",
        "enrollment_count",
        "total_revenue",
        "teacher_id",
        "teacher_name",
        "category_avg_revenue",
        zeroifnull("added").alias("added_enrollments"),
    )


def _initialize_store(store: Store, data_dir: str) -> None:
    tables = load_named_tables(store.spark, data_dir, *CATALOG_TABLES)
    null_lineage_columns = ("bigint(NULL) AS workbook_id", "int(NULL) AS sheet_row")
    tables[PURCHASE_LOG] = tables.pop(TRANSACTIONS.name).selectExpr(
        *null_lineage_columns, "*"
    )
    tables[LOAD_REPORT] = create_local_df(store.spark, [], LOAD_REPORT_SCHEMA)
    publish(store.spark, store.folder, tables)


def _apply_workbooks(draft: DraftVersion, files_df: DataFrame) -> dict[str, DataFrame]:
    """Parse the workbooks once and write the upserted tables, new purchases and load report."""
    stored_tables = {name: draft.store.read(name) for name in UPSERT_KEYS}
    stored_tables[TRANSACTIONS.name] = draft.store.read(PURCHASE_LOG)
    sheet_schemas = {
        name: table.as_stored(stored_tables[table.name])
        for name, table in workbooks.SHEETS.items()
    }
    cells = stage(workbooks.read_cells(files_df, sheet_schemas))
    upload_times = stage(files_df.select("workbook_id", "uploaded_at"))

    tables = {LOAD_REPORT: workbooks.load_report(cells, sheet_schemas)}
    for sheet, table in sheet_schemas.items():
        sheet_df = workbooks.typed_rows(cells, sheet, sheet_schemas)
        key = UPSERT_KEYS.get(table.name)
        if key is None:
            tables[PURCHASE_LOG] = sheet_df
        else:
            updates_df = sheet_df.join(upload_times, "workbook_id")
            tables[table.name] = deliveries.upsert_rows(
                stored_tables[table.name], updates_df, key
            )
    return draft.write_all(tables)
