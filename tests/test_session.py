from siptally.session import build_session


def test_defaults_apply_only_to_unset_config_keys(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Sao_Paulo"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
