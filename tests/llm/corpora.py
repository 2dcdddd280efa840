"""Small synthetic corpora for tests."""

import random
import re

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÄÖÜ İstanbul ſ K stay as They ARE",
    "no break   em\u0085 next　 \x1c \x1f end  ",
    "日本語のテキスト。😀 émoji 👩‍👩‍👧 and é",
    "it's they'RE we'll   \n\n  x\r\ny \x00 nul 12345 ٣٤ <|endoftext|> !!!",
    "a a a a a a a a a a",
    "same line\nsame line\n \n \nsame line",
]


def prose(seed, n_words=120):
    """Generate sentences of synthetic words mixed with English stop words, three sentences per line."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "lo", "mi", "nu", "ra", "te", "vo", "zé"]
    words = []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = (
            rng.choice(["the", "a", "is", "of", "and"])
            if rng.random() < 0.3
            else synthetic_word
        )
        words.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(words).rstrip(" .\n") + "."


def corpus(spark, texts):
    """Create a multi-partition DataFrame of documents with ids starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)


def collect_by_id(df):
    """Collect rows into a dictionary keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
