"""Append-only streaming tables for scored proposals and ingested workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coursecast.models.bundle import Bundle
from coursecast.models.scoring import score_proposals
from coursecast.operators.sizing import cached
from coursecast.sources import workbooks
from coursecast.sources.schemas import TRANSACTIONS, Table
from coursecast.sources.store import DraftVersion, Store

SCORED_PROPOSALS = "scored_proposals"
WORKBOOK_TRANSACTIONS = "workbook_transactions"
WORKBOOK_STATUS = "workbook_status"


def append_scored_proposals(
    draft: DraftVersion, proposals: DataFrame, bundle: Bundle
) -> None:
    """Score a batch of proposals and append them to `SCORED_PROPOSALS`."""
    draft.write(SCORED_PROPOSALS, score_proposals(proposals, bundle))


def append_workbooks(
    draft: DraftVersion, files: DataFrame, table: Table = TRANSACTIONS
) -> None:
    """Append each file's rows to `WORKBOOK_TRANSACTIONS` and its status to `WORKBOOK_STATUS`."""
    sheets = {"Transactions": table}
    with cached(workbooks.read_cells(files, sheets)) as cells:
        draft.write(
            WORKBOOK_TRANSACTIONS, workbooks.typed_rows(cells, "Transactions", sheets)
        )
        draft.write(
            WORKBOOK_STATUS,
            cells.filter("sheet_row IS NULL")[["workbook_id", "status"]],
        )


def get_workbook_load_status(store: Store) -> DataFrame:
    """Return each received workbook's load status and a summary of its stored transactions."""
    workbook_stats = (
        store.read_appended(WORKBOOK_TRANSACTIONS)
        .groupBy("workbook_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("total_amount"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    load_status = store.read_appended(WORKBOOK_STATUS).join(
        workbook_stats, "workbook_id", "left"
    )
    return load_status.fillna(0, ["row_count", "total_amount"])
