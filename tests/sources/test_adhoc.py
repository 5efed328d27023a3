import pytest

from siftmill.errors import DataError, MissingColumnsError
from siftmill.sources.adhoc import open_source, run_sql
from siftmill.sources.tables import Table
from tests.builders import write_text
from tests.comparing import rows


def test_run_sql_resolves_files_tables_and_dataframes_by_name(spark, frame, tmp_path):
    frame("id INT, stock INT", [(1, 4), (2, 5)]).write.parquet(str(tmp_path / "stock"))
    frame("id INT, shelf STRING", [(1, "top")]).createOrReplaceTempView("known_shelves")
    prices_path = write_text(tmp_path / "prices.csv", "id,price\n1,900\n2,80\n3,\n")
    typed_sources = {"prices": f"csv[id INT, price INT]:{prices_path}"}
    high_price_df = run_sql(
        spark, "SELECT * FROM prices WHERE price > 100", typed_sources
    )
    sources = {
        "dear": high_price_df,
        "stock": f"parquet:{tmp_path}/stock",
        "shelves": "table:known_shelves",
    }

    result_df = run_sql(
        spark, "FROM dear JOIN stock USING (id) JOIN shelves USING (id)", sources
    )

    assert rows(result_df) == [(1, 900, 4, "top")]
    assert not any(map(spark.catalog.tableExists, ["prices", *sources]))


@pytest.mark.parametrize("kind", ["csv", "csv[dept_id STRING]", "csv[hr_departments]"])
def test_csv_codes_preserve_leading_zeros(spark, tmp_path, kind):
    path = write_text(
        tmp_path / "codes.csv", "dept_id,dept_name,manager_id\n01,a,\n1,b,\n"
    )
    result_df = run_sql(
        spark, "SELECT DISTINCT dept_id FROM codes", {"codes": f"{kind}:{path}"}
    )
    assert rows(result_df) == [("01",), ("1",)]


def test_rejects_stored_table_missing_declared_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "ids"))
    with pytest.raises(MissingColumnsError, match="name"):
        open_source(
            spark, f"parquet:{tmp_path}/ids", Table("ids", "id BIGINT, name STRING")
        )


def test_rejects_source_without_format_prefix(spark):
    with pytest.raises(DataError, match="csv:"):
        open_source(spark, "/data/orders")
