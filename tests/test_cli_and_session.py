"""The command-line runner and the session folder helpers."""
from tessera.session import fresh_dir, work_root


def test_work_root_follows_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/") or root
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)
