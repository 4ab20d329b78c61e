"""A small test corpus that covers edge cases. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.definitions import sql_definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    *(
        "kept",
        "score",
        "size",
        "fingerprint",
        "n_words",
        "label",
        "start",
        "shard",
        "position",
        "offset",
    ),
    *(
        "content",
        "doc_key",
        "text_key",
        "wanted",
        "root",
        "_spare",
        "_SPARE_",
        "a.b",
        "back`tick",
    ),
)
_SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "vu", "é", "ña", "語", "pe", "dri", "on")


def prose(seed: int | str, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    return " ".join(
        word + random.Random(word).choice(["###", "$$$", " |"])
        for word in prose(seed, words).split()
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    passage = prose("passage", 120)
    article = prose("article", 900)
    return [
        *[
            (
                n,
                f"{prose(n, 70)}\n{'  HOME | Contact ' if n % 3 else 'home | contact'}\n\nEnd {n}",
            )
            for n in range(12)
        ],
        *[
            (
                n,
                f"{prose(n, n)} {' '.join(passage.split()[n - 20 :])} {prose(-n - 500, 30)}",
            )
            for n in range(20, 32)
        ],
        *[(n, f"{article} {prose(n, 1)}") for n in range(40, 46)],
        *[(n, junk(n, 60)) for n in range(50, 58)],
        (60, None),
        (61, ""),
        (62, " \t\r\n\x0b\x0c"),
        (63, "one"),
        (64, "Two WORDS"),
        (65, "no break here \x1c\x85 \x00 \U0001f697 é ́ İß ΣΟΦΟΣ it's <|endoftext|>"),
        (66, "a" * 3_000),
        (67, "to be " * 400),
        (68, prose("long", 40_000) + "\n" + passage),
        (
            69,
            "Released under the MIT\nLicense; see the Apache-License and the GNU General  Public License.",
        ),
        (-7, passage.replace(" ", "\t\n")),
        (2**62, article),
        *[(70, prose("repeated row", 80))] * 3,
        (71, prose("shared id", 60) + " " + passage),
        (71, prose("same id, other text", 60)),
        (None, passage),
        (None, prose("no id", 60)),
        (None, None),
    ]


def write_corpus(
    corpus_dir: Path, texts: list[tuple], extra_columns: tuple[str, ...] = ()
) -> str:
    """Write ``documents``, with some null sources and lengths, and ``labels`` that mark junk texts as low quality."""
    rows = [
        (
            doc_id,
            text,
            None,
            (None, "b", "a", "a", "é", "Z")[index % 6],
            len(text) if text and index % 5 else None,
        )
        for index, (doc_id, text) in enumerate(texts)
    ]
    documents = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in extra_columns:
        documents = documents.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    labels = [
        {"doc_id": doc_id, "quality": text and int("###" not in text)}
        for doc_id, text in texts
        if text != ""
    ]
    pq.write_table(documents, corpus_dir / "documents.parquet")
    labels_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(labels, labels_schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def read_rows(corpus_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def make_texts_df(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in texts], schema)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(corpus_dir: str, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        return connection.sql(sql_definition(name)).fetchall()
