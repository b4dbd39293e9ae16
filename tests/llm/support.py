"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row doc new key seed place count rank score kind value set_id root leader piece
    length offset ids part side trusted confirmed measures _salt _place digest payload""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER_CASE) if lower else text
    )


def generate_words(seed, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 12))) for _ in range(count)]


def generate_prose(seed, count: int, vocabulary: list[str]) -> str:
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=count))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï\xa0cöde   😀 é \x00 \x1c İΣ 中文 <|endoftext|> it's"),
    (9007, " ".join(generate_words("long", 30_000))),
    (9008, "x" * 20_000),
    (9009, "again " * 3_000),
    (9010, "a row that comes twice in the table"),
    (9010, "a row that comes twice in the table"),
    (None, "a row without any id"),
    (-5, "12 34 %% ** <|> #$&"),
]


def create_documents_df(spark, rows, partitions: int = 3):
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns to catch name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text"), r)) for r in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark, table).repartition(partitions)


def with_conflicting_columns(spark, table: pa.Table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)
