"""Synthetic corpus tables for tests. All data is generated, including edge cases and toxic examples."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "ONE", "one  two", "One\vtwo"]
EDGE_CASE_TEXTS += ["É a b", "é a b", "a\u00a0b c d", "🚒 " * 9, "a\0 b c"]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://org?/",
        "http://EXAMPLE.Org/es/a?b#c",
    ),
    *(
        "http://myexample.org/es/",
        "http://a.b.example.org/en/12",
        "http://example.org/en/",
        "http://example.org/ES/",
    ),
    *(
        "http://example.org.com/de/",
        "http://example.org:80/es/",
        "http://.com/fr/",
        "http://É.com/de/é",
    ),
    *(
        "http://x.com#/de/",
        "http://x\n.com/de/\n",
        "http://example.org./es/",
        "a://b://c.org/",
    ),
    "http://x.com/de/" + "long/" * 20_000,
]


def prose(rng: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "ble",
        "co",
        "er",
        "ing",
        "la",
        "mi",
        "nt",
        "ou",
        "re",
        "sh",
        "th",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def write_corpus(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_corpus() -> dict[str, list[dict]]:
    """Generate edge-case rows, exact duplicates, near-duplicate chains, shared boilerplate and clustered vectors."""
    rng = random.Random(1)
    base_text = prose(rng, 200)
    shared_passage = prose(rng, 80)
    edit_chain = [prose(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    numbers = [str(number) for number in range(22)]
    threshold_texts = [" ".join(numbers), " ".join(numbers[:19]), " ".join(numbers[4:])]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *threshold_texts,
        *[prose(rng, 60)] * 80,
        prose(rng, 30_000),
        "x" * 9000,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(60)]
    texts += [
        f"{shared_passage} {prose(rng, rng.randint(5, 20))}\n\n Home | Contact\r\n"
        for _ in range(30)
    ]
    rng.shuffle(texts)
    sources = ["hot"] * 4 + ["a", "b", "c", "d", "e", "", None]
    documents = [
        {"doc_id": 7 * n - 99, "text": text, "source": rng.choice(sources)}
        for n, text in enumerate(texts)
    ]

    sample_normal = np.random.default_rng(1).standard_normal
    centroids = sample_normal((6, 16))
    vectors = [
        (centroids[n % 6] + 0.27 * sample_normal(16)).tolist() for n in range(240)
    ] + [centroids[0].tolist()] * 70
    vectors += [None, [0.0] * 16] * 2 + [
        [invalid_value, *[1.0] * 15]
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    ] * 2
    rng.shuffle(vectors)
    labels = rng.choices([0, 0, 0, 0, 1, None], k=len(vectors))
    return {
        "documents": documents,
        "labels": [
            {"doc_id": row["doc_id"], "toxic": rng.choice([0, 0, None])}
            for row in documents[::2]
        ],
        "embeddings": [
            {"vec_id": 5 * n - 50, "embedding": x, "label": labels[n]}
            for n, x in enumerate(vectors)
        ],
        "pages": [
            {"page_id": n, "url": url}
            for n, url in enumerate(EDGE_CASE_URLS + ["http://hot.com/de/"] * 200)
        ],
    }
