"""Tables that take each other's place."""

from pathlib import Path
from urllib.parse import urlparse

from launchpulse.session import Succession, stored


def test_only_the_last_table_of_a_succession_stays(spark):
    folder = lambda df: Path(urlparse(df.inputFiles()[0]).path).parent
    other = stored(spark.range(3), "other")
    steps, table, folders = Succession(), other, []
    for _ in range(3):
        table = steps.store(table.selectExpr("id + 1 AS id"), "step")
        folders.append(folder(table))
    assert sorted(r.id for r in table.collect()) == [3, 4, 5]
    assert [f.exists() for f in folders] == [False, False, True]
    assert other.count() == 3
