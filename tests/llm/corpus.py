"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from casemill.llm.tables import TABLE_SCHEMAS
from tests.support import create_df

SYLLABLES = "ka lo mi ne su ra te vo di pa gu fe shi on el ar".split()

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    ids part shard offset start length piece seat row share score band size digest signature pivot tile block label
    component_id n_shingles host parts rule state fingerprint predicted count rank floor action
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, averaging about fifty words per line."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's  we'll   I'M 'd\n\n  don't ",
    "a  <|endoftext|>  b<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof text|>",
    "café ́x İstanbul ΟΔΟΣ ß ﬁ 한글 한 中文字 😀👍🏽",
    "a  b \nc　 \u0085 d \n  e  \x1c \x1f\n\x00 \x7f \x00 ﻿",
    "12345 6.7e8 https://a.example/x?y=1&z=</w>",
    "a" * 3000,
    "ab" * 2049 + " " * 70 + "!" * 600,
    "Same text twice.",
    "Same text twice.",
    generate_text(1, 30_000),
]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark, texts: dict):
    """Create a multi-partition documents DataFrame with clashing columns that must not affect results."""
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", texts.items()).repartition(3)
    )


def track_max_group_sizes(monkeypatch, module) -> list[int]:
    """Patch ``module.map_groups`` and return a list that records the largest group's row count on each call."""
    max_group_sizes = []
    original_map_groups = module.map_groups

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return max_group_sizes


def assign_sparse_ids(texts: list) -> dict:
    """Key the texts by non-contiguous positive and negative ids that exceed 32 bits."""
    return {(i * 7919 % 10007 - 5000) * 2**33 + i: text for i, text in enumerate(texts)}


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet. Tables not provided are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def reference_token_ids(tokenizer_path: str, texts: dict) -> dict:
    inputs = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        inputs, add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
