from askhouse.session import case_sensitive_session, start_session
from tests.support import settings


def test_case_sensitive_session_copies_config_from_reused_session(spark):
    reused_session = start_session(
        spark.sparkContext.appName, {"spark.executor.heartbeatInterval": "10s"}
    )
    with settings(reused_session, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = case_sensitive_session(reused_session)
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cloned_session.conf.get("spark.sql.caseSensitive") == "true"
