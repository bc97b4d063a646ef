"""Tests for how the shared DataFrame helpers use session config and the checkpoint directory."""

from coursecast.llm import frames
from coursecast.llm.arrays import SLICE_BYTES


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = frames.materialize(session.range(9).repartition(2))
    assert materialized_df.count() == 9
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert session.conf.get(frames.SHUFFLE_CLEANUP_CONF) == "false"


def test_preserves_user_configured_arrow_batch_size(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(frames.ARROW_BATCH_BYTES_CONF, "1000")
    for session in (default_session, configured_session):
        frames.limit_arrow_batch_size(session)
    assert default_session.conf.get(frames.ARROW_BATCH_BYTES_CONF) == str(SLICE_BYTES)
    assert configured_session.conf.get(frames.ARROW_BATCH_BYTES_CONF) == "1000"
