"""Test the on-disk size of output tables."""

import pyarrow.parquet as pq

from coursecast.plans import reports


def test_high_cardinality_lookup_names_are_dictionary_encoded(
    spark, odd_dir, tmp_path, monkeypatch
):
    num_names, num_rows = 80_000, 480_000
    enriched_df = spark.range(num_rows, numPartitions=1).selectExpr(
        f"md5(string(id % {num_names})) AS name"
    )
    monkeypatch.setattr(
        reports.merging, "master_transactions", lambda tables: enriched_df
    )
    reports.build_reporting_tables(spark, odd_dir, str(tmp_path))

    (parquet_path,) = (tmp_path / "master_transactions").rglob("*.parquet")
    assert (
        pq.ParquetFile(parquet_path)
        .read()["name"]
        .equals(enriched_df.toArrow()["name"])
    )
    assert parquet_path.stat().st_size < 20 * num_names + 3 * num_rows
