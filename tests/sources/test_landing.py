import csv
import re
from pathlib import Path

from siftmill.sources.landing import as_one_csv
from tests.comparing import executed_plans

LINES_DDL = "line_no BIGINT, n INT, note STRING"


def read_single_csv(directory: Path) -> list[list[str]]:
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_writes_single_sorted_csv_using_multiple_tasks(
    spark, frame, as_if_large, tmp_path
):
    records = [(n, n, f'é "{n}",\nnext') for n in range(300)]
    with executed_plans(spark) as plans:
        as_one_csv(
            frame(LINES_DDL, records[::-1]).repartition(4), str(tmp_path / "inbox")
        )
    expected = [[str(n), note] for _, n, note in records]
    assert read_single_csv(tmp_path / "inbox") == [["n", "note"], *expected]
    assert re.search(r"rangepartitioning\(line_no", "".join(plans))
    assert "SinglePartition" not in "".join(plans)


def test_empty_dataframe_writes_header_only_file(frame, tmp_path):
    as_one_csv(frame(LINES_DDL), str(tmp_path / "inbox"))
    assert read_single_csv(tmp_path / "inbox") == [["n", "note"]]
