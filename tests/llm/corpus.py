"""Small test corpora. All texts, license notices and credentials are synthetic."""

import hashlib
import random
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = """
    row key doc_key kept keep_id size chunk recipe shard slot curve weight tie n_tokens n_bytes row_no ids matches
    spans origin draw epochs cut language host declared votes digest set_id class_id count""".split()


class Corpus:
    def __init__(self, folder: Path):
        self.path = str(folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    @cached_property
    def documents(self) -> list[dict]:
        return self.rows("documents")

    @cached_property
    def texts(self) -> list[tuple[int | None, str]]:
        return [(row["doc_id"], row["text"] or "") for row in self.documents]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/documents.parquet")

    def sql(self, query: str, table_name: str) -> list[dict]:
        connection = duckdb.connect()
        connection.register(
            table_name, pq.read_table(f"{self.path}/{table_name}.parquet")
        )
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def write_table(folder: Path, name: str, table: pa.Table, n_files: int = 3) -> None:
    (folder / f"{name}.parquet").mkdir()
    for part in range(n_files):
        rows = table.take(pa.array(range(part, len(table), n_files), pa.int64()))
        pq.write_table(rows, folder / f"{name}.parquet" / f"{part}.parquet")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    texts = pa.array(texts, pa.string())
    return spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int, letters: str = "etaoinshrdl") -> str:
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def build_edge_case_documents() -> pa.Table:
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n\x0b\x0c\r",
            "\x00",
            "\x1c\x85\xa0 ",
            "12345 678",
            "word",
            "Word",
            "two words",
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", "  "),
            base_text.replace(" ", "\n"),
            base_text.upper(),
            apply_random_edits(base_text, 1, 1),
        ),
        *(
            long_text,
            apply_random_edits(long_text, 2, 40),
            "x" * 70_001,
            " " * 70_001 + "end",
            "😀é́ 日本語。" * 6000,
        ),
        "it's <|endoftext|> I'LL <s> we've</s> ▁ ﬁ İ ՘a 1\U00011de0 \r\n\r\n  x  ",
        "😀 The MIT  License; CC-BY cc by_cc by. GNU\nGeneral Public Licence, xapache license apache licenseé",
        '😀 PassWord\' : "abcdefghijkl" token=secret: 0123456789abcdef0 apikey=short',
        "AKIAAKIA0123456789 AKIA0123 ſecret=abcdefghijklm api_key:=bcdefghijkl",
        *(generate_text(seed, 40 + seed) for seed in range(10, 40)),
    ]
    sources = ["web", "Web", None, "", "é", "web", "web"]
    languages = ["en", "en", None]
    rows = [
        {"doc_id": i, "text": text, "lang": languages[i % 3], "source": sources[i % 7]}
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[10],
        rows[16],
        rows[30],
        rows[30],
        rows[31] | {"doc_id": None},
        rows[32] | {"text": generate_text(3, 50)},
    ]
    rows += [
        dict.fromkeys(rows[0]),
        rows[33] | {"doc_id": None, "text": generate_text(4, 50)},
    ]
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b `c`"], "extra")
    return pa.Table.from_pylist(
        [
            row | {"n_chars": len(row["text"]) if row["text"] else None} | extra_columns
            for row in rows
        ]
    )
