"""Test pipeline stages individually and end to end. All toxic text, low-quality text and credentials are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm.inputs import TOKENIZER_FILE, get_tokenizer_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, corpus, prose
from tests.support import table

CLEAN_TEXTS = [prose(seed) for seed in range(60)] + [prose(60, 20_000)]
REPAIRED_TEXTS = {
    f"Home | News | Sport\n{prose(70)}": prose(70),
    f"The password=not-real is here. {prose(71)}": f"The password=[REDACTED] is here. {prose(71)}",
}
TOXIC_TEXTS = [f"{prose(seed)} You stupid, pathetic scum." for seed in range(80, 95)]
REMOVED_TEXTS = [
    *TOXIC_TEXTS,
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[-1] + " The end.",
    prose(72).replace(" ", "### "),
    "again and " * 50,
    *EDGE_CASE_TEXTS,
]
TEXTS = [*CLEAN_TEXTS, *REPAIRED_TEXTS, *REMOVED_TEXTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    corpus(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(text in TOXIC_TEXTS))
        for doc_id, text in enumerate(TEXTS)
        if doc_id % 2
    ]
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_packs_exactly_the_clean_text(spark, folder):
    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run_pipeline(spark, folder).orderBy("doc_id", "start").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE)).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == dict(enumerate([*CLEAN_TEXTS, *REPAIRED_TEXTS.values()]))


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (5, 3, 3, 5, 5))),
)
def test_stages_handle_edge_case_tables(spark, folder, stage, n_rows):
    rows = [
        (1, prose(1, 50)),
        (1, prose(1, 50)),
        (None, prose(2, 50)),
        (3, None),
        (4, ""),
    ]
    colliding_columns = [
        "score",
        "kept",
        "document",
        "fingerprint",
        "text_hash",
        "is_first",
        "count",
        "ids",
        "lane",
        "odd.name",
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_columns, lit("theirs"))
    )
    result = stage(spark, docs, folder)
    assert (result.count(), stage(spark, docs.limit(0), folder).count()) == (n_rows, 0)
    if stage is not corpus_pipeline.pack_sequences:
        assert result.dtypes == docs.dtypes
        assert {tuple(row)[2:] for row in result.collect()} == {
            ("theirs",) * len(colliding_columns)
        }
