import datetime as dt
import random

import pytest

from siftmill.errors import DataError, MissingColumnsError
from siftmill.sources import delimited
from siftmill.sources.delimited import ROUND_TRIP_DIALECT, Dialect, read_csv, write_csv
from siftmill.sources.drifting import read_by_header, read_records
from siftmill.sources.tables import Table
from tests.builders import read_rows, write_text
from tests.comparing import max_partition_rows, rows

SAMPLE_TABLE = Table(
    "things",
    "n INT, name STRING, note STRING",
    optional=("note",),
    aliases={"title": "name"},
)
EDGE_CASE_STRINGS = [
    None,
    "",
    " x ",
    "a,b",
    '"',
    '"q"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "NA",
    "é😀",
]

parametrize_dialects = pytest.mark.parametrize(
    "dialect", [Dialect(True), Dialect(False)]
)


def test_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    records = [
        (n, text, text)
        for n, text in enumerate([*EDGE_CASE_STRINGS, "a,\0", "long" * 30_000])
    ]
    assert rows(write_csv(frame(SAMPLE_TABLE.ddl, records), str(tmp_path))) == records
    assert (
        rows(read_csv(spark, str(tmp_path), SAMPLE_TABLE, ROUND_TRIP_DIALECT))
        == records
    )
    python_parsed = {int(row["n"]): row["name"] for row in read_rows(tmp_path)}
    assert python_parsed == {n: text or "" for n, text, _ in records}


def test_write_csv_overwrites_only_previous_output(frame, tmp_path):
    df = frame(SAMPLE_TABLE.ddl, [(1, "x", None)])
    write_text(tmp_path / "interrupted/part-00000.csv", "n,name,note\n9,stale,\n")
    assert rows(write_csv(df, f"{tmp_path}/interrupted")) == [(1, "x", None)]

    write_text(tmp_path / "unrelated/notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(df, f"{tmp_path}/unrelated")
    assert (tmp_path / "unrelated/notes.txt").exists()


def test_round_trip_preserves_timestamp_microseconds(frame, tmp_path):
    records = [
        (1, dt.datetime(2025, 3, 9, 2, 30)),
        (2, dt.datetime(2025, 3, 9, 2, 30, 0, 1)),
    ]
    assert (
        rows(write_csv(frame("n INT, at TIMESTAMP_NTZ", records), str(tmp_path)))
        == records
    )


def test_doubles_use_plain_notation_and_round_trip_exactly(frame, tmp_path):
    plain_decimals = ["81657398199.29", "-10000000.0", "0.0004", "12.5", "0.0"]
    edge_cases = [1e7 / 3 * 7, 1e-5 / 3, 1e300, 5e-324, float("inf"), None]
    records = list(enumerate([*map(float, plain_decimals), *edge_cases]))
    assert (
        rows(write_csv(frame("n INT, amount DOUBLE", records), str(tmp_path)))
        == records
    )
    assert [row["amount"] for row in read_rows(tmp_path)][
        : len(plain_decimals)
    ] == plain_decimals


@parametrize_dialects
@pytest.mark.parametrize(
    "text",
    [
        "name,extra,n\nx,y,1\n",
        "n,title\r\n1,x\r\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}n,name\n1,x",
        ",n,name\n0,1,x\n",
        "n,name\n1.0,x\n",
        '"n","name"\n\n"1","x"\n',
    ],
    ids=["moved", "alias", "byte_order_mark", "unnamed_column", "as_float", "quoted"],
)
def test_columns_are_resolved_by_header_name(spark, tmp_path, text, dialect):
    path = write_text(tmp_path / "things.csv", text)
    assert rows(read_csv(spark, path, SAMPLE_TABLE, dialect)) == [(1, "x", None)]


def test_null_tokens_and_delimiters(spark, tmp_path):
    path = write_text(tmp_path / "things.csv", 'n;name;note\nNA;NA;""\n')
    dialect = Dialect(null_tokens=("NA",), delimiter=";")
    assert rows(read_csv(spark, path, SAMPLE_TABLE, dialect)) == [(None, None, "")]


def test_missing_column_or_input_fails_fast(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="name"):
        read_csv(spark, write_text(tmp_path / "things.csv", "n\n1\n"), SAMPLE_TABLE)
    with pytest.raises(DataError, match="no input"):
        read_csv(spark, str(tmp_path / "absent.csv"), SAMPLE_TABLE)


@parametrize_dialects
def test_header_mismatch_between_files_raises(spark, tmp_path, dialect):
    write_text(tmp_path / "a.csv", "n,name\n1,2\n")
    write_text(tmp_path / "b.csv", "name,n\n3,4\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SAMPLE_TABLE, dialect).collect()


def test_invalid_number_raises_instead_of_casting_to_null(spark, tmp_path):
    with pytest.raises(Exception, match="n is not a valid int: 2.5"):
        read_csv(
            spark, write_text(tmp_path / "things.csv", "n,name\n2.5,x\n"), SAMPLE_TABLE
        ).collect()


@parametrize_dialects
def test_empty_file_returns_empty_dataframe(spark, tmp_path, dialect):
    empty_df = read_csv(
        spark, write_text(tmp_path / "things.csv", ""), SAMPLE_TABLE, dialect
    )
    assert (empty_df.columns, empty_df.count()) == (["n", "name", "note"], 0)


@pytest.mark.parametrize("split_bytes", ["400", "1000000"])
def test_line_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    for name, numbers in (
        ("a", range(1, 30)),
        ("b", range(30, 900)),
        ("c", range(900, 1000)),
    ):
        write_text(tmp_path / f"{name}.csv", "n\n" + "\n".join(map(str, numbers)))
    table = Table("numbers", "line_no BIGINT, n INT", arrival="line_no")
    df = read_csv(spark, str(tmp_path), table, Dialect(multiline=False))
    assert rows(delimited.with_line_numbers(df, "line_no")) == [
        (n, n) for n in range(1, 1000)
    ]


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.mark.parametrize(
    ("last_name", "is_split"),
    [
        ('"a ""b"""', True),
        ('12" vinyl', True),
        ('"a\nb"', False),
        ('12","\n"', False),
        ("a\rb", False),
    ],
)
def test_file_is_split_unless_it_has_multiline_fields(
    spark, small_splits, tmp_path, last_name, is_split
):
    write_text(tmp_path / "large.csv", "n,name\n" + "1,x\n" * 999 + f"2,{last_name}\n")
    df = read_csv(spark, str(tmp_path), SAMPLE_TABLE)
    assert len(rows(df)) == 1000
    assert (max_partition_rows(df) < 1000) == is_split


@pytest.mark.parametrize("padding", [0, 1000])
@pytest.mark.parametrize("line_break", ["", "\n"])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_parsing_is_consistent_across_file_sizes(
    spark, small_splits, tmp_path, padding, line_break, header_end
):
    lines = f'1,a\r\n2,b\n\n   \n\r\n3,12" vinyl\r\n4,"c{line_break}d"\r\n5,\r\n'
    path = write_text(
        tmp_path / "things.csv", f"n,name{header_end}{lines}" + "9,x\n" * padding
    )
    expected = [(1, "a"), (2, "b"), (3, '12" vinyl'), (4, f"c{line_break}d"), (5, None)]
    for df in (
        read_csv(spark, path, SAMPLE_TABLE),
        read_csv(spark, path, SAMPLE_TABLE, Dialect(multiline=True)),
        read_records(spark.read, path, SAMPLE_TABLE),
    ):
        assert rows(df, "n", "name") == expected + [(9, "x")] * padding


def test_split_read_matches_multiline_read(spark, small_splits, tmp_path):
    rng = random.Random(0)
    table = Table("texts", "a STRING, b STRING, c STRING")
    fields = [
        "",
        " ",
        "a",
        "b",
        "c",
        "#",
        "\\",
        'x"',
        ' "x',
        '""',
        '" , "',
        '""""',
        "\t",
        "é",
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(3000)]
    text = "a,b,c\n" + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    path = write_text(tmp_path / "texts.csv", text)
    split_df = read_csv(spark, path, table)
    assert max_partition_rows(split_df) < 1000
    assert rows(split_df) == rows(read_csv(spark, path, table, Dialect(multiline=True)))


def test_read_by_header_raises_on_too_many_columns(spark, tmp_path):
    path = write_text(tmp_path / "wide.csv", "n,name,x,y,z,note\n")
    with pytest.raises(Exception, match="more than 4 columns"):
        read_by_header(spark.read, path, SAMPLE_TABLE, extra_columns=1).collect()


def test_parses_csv_records_from_string_column(frame):
    payloads_df = frame("payload STRING", [('"a,""b""",1,',), ('"",2,"x\ny"',)])
    parsed_df = delimited.parse_records(
        payloads_df, "payload", ["name", "n", "note"], SAMPLE_TABLE
    )
    assert rows(parsed_df) == [(1, 'a,"b"', None), (2, "", "x\ny")]
