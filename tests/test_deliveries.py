"""Tests for raw source tables, delivered with undeclared columns or as workbooks to merge."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coursecast.plans import audit
from coursecast.sources.schemas import CATALOG_TABLES
from coursecast.sources.tables import load_tables_with_extra_columns
from tests.catalogs import write_tables

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)


def make_teacher_row(teacher_id, name):
    return (teacher_id, name, 40, "F", "Data", 5, 4.0)


def test_audit_scans_transactions_at_most_five_times(spark, data_dir):
    tables = audit.build_audit_tables(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    ).values()
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in tables]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 4 + 4 + 4 + 3 + 2
    assert sum("amount" in scan or "payment_method" in scan for scan in scans) == 5
