"""Fuzz tests comparing the JSON decoder with Python's ``json`` module on thousands of corrupted bodies."""

import json
import random

import pytest

from sirenlake.sources import bodies

RECORDS = [
    {"id": 'a"}]\\é', "size": -1.5e3, "cell": {"x": [True, None, "\n"]}},
    {},
    {"id": None},
    {"id": "b"},
]


def damaged(text: str) -> list[str]:
    """Return every prefix and suffix of the text, plus copies with up to three random character edits."""
    rng = random.Random(0)
    variants = [
        part
        for split_pos in range(len(text))
        for part in (text[:split_pos], text[split_pos:])
    ]
    for _ in range(6000):
        variant = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *"[]{}\",:\\ \n0e'/"])
                + variant[pos + rng.randrange(2) :]
            )
        variants.append(variant)
    return variants


def outcome(body: str, nested: bool) -> tuple[str, int]:
    try:
        parsed = json.loads(body)
    except ValueError:
        return bodies.UNDECODABLE, 0
    responses = parsed if nested else [parsed]
    if not isinstance(responses, list) or not all(
        isinstance(response, list) for response in responses
    ):
        return bodies.WRONG_LAYOUT, 0
    records = [record for response in responses for record in response]
    if not all(isinstance(record, dict) for record in records):
        return bodies.WRONG_LAYOUT, 0
    return bodies.OK if records else bodies.EMPTY, len(records)


@pytest.mark.parametrize("nested", [False, True])
def test_status_and_record_count_match_strict_parser(spark, nested):
    texts = damaged(json.dumps([RECORDS[:2], [], RECORDS[2:]] if nested else RECORDS))
    df = spark.createDataFrame([(text,) for text in texts], "body string")
    decoded = (
        bodies.decode(df, bodies.record_schema(["id"]), nested)
        .select("body", "status", "n_records")
        .collect()
    )
    assert len(decoded) == len(texts)
    assert [
        row
        for row in decoded
        if (row.status, row.n_records) != outcome(row.body, nested)
    ] == []
