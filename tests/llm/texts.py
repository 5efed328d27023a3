"""Synthetic test documents, including edge cases. All addresses and numbers are fictitious."""

import random
import re
import string
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siftmill.sources.tables import Table

DOCS_DDL = "doc_id BIGINT, text STRING"

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = "row text_hash size count word spans terms ids fingerprint score lot label _run".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an er on th re in ou ble tion é ß ñ".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words from the given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    for index in range(0, num_words, 12):
        tokens[index], tokens[index - 1] = (
            tokens[index].capitalize(),
            tokens[index - 1] + ".",
        )
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    passage = generate_text(1, 60)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "a a a a a a",
        "\x1cno\x1dbreak\x85in\xa0here at　all \x00 ",
        "  leading and  trailing \n\n \n",
        "ÉCOLE École İstanbul ΣΊΣΥΦΟΣ 😀😀 𝒜𝒷 日本語のテキスト。",
        "it's they'll 'd 1,000.50 x.y,z <|endoftext|> a<|endoftext|>b \xa0 c　 d \n e",
        "same line\nother line\nsame line\n\n\n \n \nsame line\r\nsame line",
        "# * $ % & | < > " * 30,
        "😀 Ask ann.lee@mail.example or +1 (202) 555-0147, 4111 1111 1111 1111 at 192.0.2.7.",
        f"{generate_text(2, 40)} {passage} {generate_text(3, 30)}",
        f"{passage}\n{generate_text(4, 25)}\t{passage}",
        *[generate_text(5, 400)] * 3,
        generate_text(5, 400) + " extra",
        generate_text(6, 12_000),
        "x" * 30_000,
        *[generate_text(seed, 40 + 7 * seed) for seed in range(10, 40)],
    ]


def edge_case_documents() -> list[dict]:
    """Build rows from the edge-case texts, plus a duplicate row, an ID with two texts, and null IDs."""
    docs = [(3 * index - 6, text) for index, text in enumerate(edge_case_texts())]
    docs += [
        docs[-1],
        (docs[-2][0], generate_text(41, 80)),
        (2**62, generate_text(1, 60)),
    ]
    docs += [(None, generate_text(5, 400)), (None, generate_text(42, 70))]
    sources = ["web", "web", "Web", "books", None, "é", ""]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id is None else "xx",
            "source": sources[(doc_id or 0) % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in docs
    ]


def write_table(data_dir: Path, table: Table, rows: list[dict]) -> None:
    """Write rows round-robin to three Parquet files so that multiple tasks read them."""
    path = data_dir / f"{table.name}.parquet"
    path.mkdir()
    for part in range(3):
        arrow_table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(table.schema))
        pq.write_table(arrow_table, path / f"part-{part}.parquet")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
