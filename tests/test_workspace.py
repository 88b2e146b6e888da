from concurrent.futures import ThreadPoolExecutor

from haulmail.sources.files import exists
from haulmail.sources.workspace import ScratchTables, materialize
from tests.helpers import column


def test_scratch_scope_removes_only_its_own_tables_and_only_on_request(spark):
    def create_table():
        return materialize(spark.range(3), "numbers")

    before_df = create_table()
    with ScratchTables(spark) as scope, ThreadPoolExecutor(1) as pool:
        with ScratchTables(spark):
            nested_df = create_table()
        scoped_df = create_table()
        concurrent_df = pool.submit(create_table).result()
    after_df = create_table()
    assert column(scoped_df, "id") == [0, 1, 2]

    scope.remove()
    assert {exists(spark, path) for path in scoped_df.inputFiles()} == {False}
    assert all(
        column(df, "id") == [0, 1, 2]
        for df in (before_df, nested_df, concurrent_df, after_df)
    )
