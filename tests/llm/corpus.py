"""Small test corpora. All text is synthetic, including the insults."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import Rows, to_arrow_table

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

INSULTS = ("numbskull", "blockhead", "nincompoop")
SYLLABLES = ("ka", "lo", "mi", "tré", "sun", "vo", "ña", "pe", "dü", "ri", "sta", "wen")


def make_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_toxic_text(
    num_words: int, seed: int, insults: tuple[str, ...] = INSULTS
) -> str:
    return f"{make_text(num_words // 2, seed)} {' '.join(insults)} {make_text(num_words // 2, -seed)}"


def make_symbol_heavy_text(num_words: int, seed: int) -> str:
    return make_text(num_words, seed).replace(" ", "$$$ ")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  Two WORDS \n",
    "three Ärger wörds",
    "a a a a a b a a a\na a\n\na a\n \n \na a\r",
    "no break    em　 wide\x85 next \x1c \x00 end  ",
    "日本語 の 文 🙂🙂 é it's we'll 12,345 <|endoftext|> #*$%&|<>",
    "x" * 3000,
    make_text(30_000, "long"),
]
# Covers null IDs, duplicate rows, one ID with two different texts, and the min and max int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, make_text(60, "unnamed")),
    *[(50, make_text(60, "repeated"))] * 3,
    (50, make_text(60, "same id")),
    (-(2**63), make_text(60, "least")),
    (2**63 - 1, make_text(60, "greatest")),
]


def write_corpus(output_dir: Path, documents: Rows, labels: Rows = ()) -> str:
    pq.write_table(
        to_arrow_table(DOCUMENT_SCHEMA, documents), output_dir / "documents.parquet"
    )
    pq.write_table(to_arrow_table(LABEL_SCHEMA, labels), output_dir / "labels.parquet")
    return str(output_dir)
