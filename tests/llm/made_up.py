"""Synthetic text and vector test data."""

import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "12 345 !!! ½",
    "x",
    "X",
    "a" * 5_000,
    "a" * 49,
    "\x00" * 120,
    "\x00" * 60 + " end",
    "日本語のテキスト、空白なし。" * 30,
    "é" + "日本語のテキスト、空白なし。" * 3 + "日月",
    "It's  <|endoftext|>\r\n\n  İSTANBUL é ΟΔΟΣ, 🙂.  x\x1c y ",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def near(vector: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    axis = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= axis * (orthogonal @ axis)
    return cosine * axis + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the sample tables, adding edge-case rows, a very long text, a repeated passage and near-duplicate groups."""
    shared_passage = generate_text(1, 60)
    base_text = generate_text(2, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50_000)} {shared_passage} {generate_text(4, 10)}",
        *(
            f"{generate_text(100 + n, n)} {shared_passage} {generate_text(200 + n, 40)}"
            for n in range(30)
        ),
        *(replace_random_words(base_text, n, n % 12) for n in range(60)),
    ]
    documents = [
        {
            "doc_id": 2**40 - 7 * n,
            "text": text,
            "lang": None,
            "source": "hot" if n % 4 else None,
            "n_chars": None,
        }
        for n, text in enumerate(texts)
    ]
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None] * 32,
        [float("nan")] * 64,
        [float("inf")] + [1.0] * 63,
    ]
    vectors += [list(centre)] * 8 + [
        list(3 * near(centre, cosine, rng)) for cosine in np.linspace(0.93, 1, 40)
    ]
    embeddings = [
        {"vec_id": 10_000 + 25 * n, "embedding": vector}
        for n, vector in enumerate(vectors)
    ]
    pages = [
        {"page_id": -1 - n, "html": html}
        for n, html in enumerate([None, "", "<p", "<html></html>"])
    ]
    for name, extra_rows in {
        "documents": documents,
        "embeddings": embeddings,
        "pages": pages,
    }.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
